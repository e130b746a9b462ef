"""Near-duplicate embeddings by lattice hashing.

Several random projections take a vector to 16 numbers, which are rounded to
two points of the E8 lattice; the pair of points is the vector's cell. A vector
also probes the cells next to its own. Vectors that meet in a cell are compared
by cosine in double precision, so the result holds no false link; a pair that
meets in several tables counts in the first one only.

Equal vectors are joined as one. A crowded cell is cut into blocks, and each
pair of blocks is compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import MIX, groups, ints, read_table, shuffle_buckets
from riverbed.llm.components import components, in_blocks
from riverbed.llm.near_documents import local_roots

COSINE = 0.93
#: Projections, the width of a lattice step for unit vectors of 64 numbers, and cells probed beside the own one.
#: They find 99.6 % of the pairs with a cosine of 0.93 and over 99.9 % of those with 0.95 or more.
TABLES, STEP, PROBES = 12, 0.24, 4
BLOCK = 1024


def shortest_vectors() -> np.ndarray:
    """The 240 neighbours of the origin in E8."""
    found = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = a, b
            found.append(v)
    found += [np.array(s) / 2 for s in product((1.0, -1.0), repeat=8) if np.prod(s) > 0]
    return np.array(found)


NEIGHBOURS = shortest_vectors()


def nearest_d8(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    near = np.round(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(x[odd] - near[odd]).argmax(1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest lattice points: whole coordinates or halves, whichever is closer."""
    whole, half = nearest_d8(x), nearest_d8(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def cell_hash(points: np.ndarray, table: int) -> np.ndarray:
    found = np.full(points.shape[:-1], table + 1, np.uint64)
    for k in range(points.shape[-1]):
        found = (found + (2 * points[..., k]).astype(np.int64).view(np.uint64)) * MIX
        found ^= found >> np.uint64(31)
    return found.view(np.int64)


class Lattice:
    """The cells of unit vectors: for each table the own cell, then the probed ones."""

    def __init__(self, size: int):
        rng = np.random.default_rng(11)
        self.projections = [np.linalg.qr(rng.standard_normal((max(size, 16), 16)))[0][:size] for _ in range(TABLES)]
        self.step = STEP * (64 / max(size, 16)) ** 0.5

    def __call__(self, unit: np.ndarray) -> np.ndarray:
        """An array of vectors x tables x (1 + PROBES)."""
        out = np.empty((len(unit), TABLES, 1 + PROBES), np.int64)
        half = PROBES // 2
        for t, projection in enumerate(self.projections):
            x = unit @ projection / self.step
            points = [nearest_e8(x[:, :8]), nearest_e8(x[:, 8:])]
            out[:, t, 0] = cell_hash(np.hstack(points), t)
            for side in (0, 1):
                rest = x[:, 8 * side : 8 * side + 8] - points[side]
                best = np.argpartition(-(rest @ NEIGHBOURS.T), half, axis=1)[:, :half]
                for k in range(half):
                    moved = list(points)
                    moved[side] = points[side] + NEIGHBOURS[best[:, k]]
                    out[:, t, 1 + side * half + k] = cell_hash(np.hstack(moved), t)
        return out


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of each usable vector; those that are zero or not finite give no row."""
    lattices: dict[int, Lattice] = {}
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        by_size: dict[int, list[int]] = {}
        for i, v in enumerate(vectors):
            if v and None not in v and np.isfinite(v).all() and any(v):
                by_size.setdefault(len(v), []).append(i)
        for size, rows in by_size.items():
            unit = np.array([vectors[i] for i in rows], np.float64)
            unit /= np.abs(unit).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            cells = lattices.setdefault(size, Lattice(size))(unit)
            yield pa.record_batch(
                {
                    "id": batch.column("id").take(pa.array(rows)),
                    "unit": pa.array([u.tobytes() for u in unit], pa.binary()),
                    "cells": pa.array(list(cells.reshape(len(rows), -1)), pa.list_(pa.int64())),
                }
            )


def _linked(table: pa.Table, cosine: float) -> pa.Table:
    """Of one bucket of block pairs: links per vector, counted with copies, and a vector it is linked with."""
    table = table.sort_by([("cell", "ascending"), ("left", "ascending"), ("right", "ascending"), ("id", "ascending")])
    ids, copies, own, left, right, cell, home = (ints(table[n]) for n in ("id", "copies", "own", "left", "right", "cell", "home"))
    number = np.concatenate(([0], np.cumsum((cell[1:] != cell[:-1]) | (left[1:] != left[:-1]) | (right[1:] != right[:-1]))))
    units = [np.frombuffer(u, np.float64) for u in table["unit"].to_pylist()]
    cells = np.array(table["cells"].to_pylist(), np.int64).reshape(len(ids), TABLES, 1 + PROBES)
    tables = np.arange(TABLES)
    out: list[tuple] = []
    cut = groups(number)
    for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
        unit = np.array(units[a:b])
        close = np.triu(unit @ unit.T >= cosine, 1)
        if left[a] != right[a]:
            close &= own[a:b, None] != own[a:b]
        one, other = np.nonzero(close)
        one, other = one + a, other + a
        # Pairs meet where one's own cell is among the other's; the first such table counts them.
        meet = (cells[one, :, :1] == cells[other]).any(2) | (cells[other, :, :1] == cells[one]).any(2)
        first = meet.argmax(1)
        here = cells[one, first, 0] == cell[a]
        here |= ~(cells[one, first, :1] == cells[other, first]).any(1) & (cells[other, first, 0] == cell[a])
        here &= meet.any(1) & (home[one] | home[other]).astype(bool)
        one, other = one[here] - a, other[here] - a
        if len(one):
            n = np.bincount(one, copies[a:b][other], b - a) + np.bincount(other, copies[a:b][one], b - a)
            met = np.flatnonzero(n)
            out.append((ids[a:b][met], n[met].astype(np.int64), ids[a:b][local_roots(b - a, one, other)[met]]))
    found = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 3
    return pa.table({"id": found[0], "n": found[1], "root": found[2]})


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine is at least
    ``cosine``. Those without a label, and those that are null, zero, or hold
    nulls or numbers that are not finite, link with nothing. Vectors of
    different sizes never link.
    """
    buckets = shuffle_buckets(vectors.sparkSession)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), "label"
    ).withColumn("id", F.when(F.col("label").isNotNull(), F.xxhash64("label", "vector")))
    equal = (
        rows.where("id is not null")
        .groupBy("id")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label"))
    )
    hashed = equal.select("id", "vector").mapInArrow(_cells, "id long, unit binary, cells array<long>")
    # The label is part of a cell's name, so vectors meet only under one label.
    known = equal.select("id", "least_id", "copies", "label").join(hashed, "id").withColumn(
        "cells", F.transform("cells", lambda c: F.xxhash64(c, F.col("label")))
    ).checkpoint()
    placed = known.select("id", F.posexplode("cells").alias("place", "cell")).select(
        "id", "cell", (F.col("place") % (1 + PROBES) == 0).alias("home")
    )
    crowded = (
        placed.groupBy("cell")
        .agg(F.count("*").alias("size"), F.max("home").alias("any_home"), F.min("id").alias("a"), F.max("id").alias("b"))
        .where("a < b and any_home")
        .select("cell", "size")
    )
    members = placed.join(crowded, "cell").join(known.drop("label"), "id")
    linked = (
        in_blocks(members, "cell", "id", "size", BLOCK)
        .withColumn("home", F.col("home").cast("int"))
        .withColumn("bucket", F.pmod(F.xxhash64("cell", "left", "right"), F.lit(buckets)).cast("int"))
        .groupBy("bucket")
        .applyInArrow(lambda t: _linked(t, cosine), "id long, n long, root long")
        .checkpoint()
    )
    links = linked.groupBy("id").agg(F.sum("n").alias("n"))
    parts = components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = known.select("id", "least_id", "copies").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    result = named.join(least, "component").join(links, "id", "left").select(
        "id", "component_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")
    )
    return rows.join(result, "id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their links at cosine 0.93 and their component."""
    return near_vectors(read_table(spark, folder, "embeddings"))
