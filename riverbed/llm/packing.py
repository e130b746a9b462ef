"""Best-fit packing of documents into training sequences of several lengths.

A document of n bytes (or tokens) takes n + 1 places, the last for a separator; documents
longer than the longest sequence are cut into pieces. Pieces are dealt at
random to shards of bounded size, and each shard is packed by itself: pieces
from long to short go to the open sequence they fill best; where none has room,
the sequence length opens whose cost per used place is expected to be least;
at the end each sequence shrinks to the shortest permitted length that holds
what it got.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import read_table

CAPACITIES = (1024, 2048, 4096, 8192)
#: Pieces of a shard, about; more shards, not larger ones, come with more documents.
SHARD_PIECES = 50_000
#: Attention makes a place in a longer sequence dearer: a sequence of c places costs c * (1 + c / ATTENTION).
ATTENTION = 65_536


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces no longer than the largest capacity: their sequence, their start in it, its final length."""
    capacities = tuple(sorted(capacities))
    cost = [c * (1 + c / ATTENTION) for c in capacities]
    order = np.argsort(-lengths, kind="stable")
    rising = np.sort(lengths).tolist()
    bins = np.zeros(len(lengths), np.int64)
    starts = np.zeros(len(lengths), np.int64)
    used: list[int] = []
    room: dict[int, list[int]] = {}  # sequences by free places
    free: list[int] = []  # the distinct numbers of free places, rising
    opened: list[int] = []

    def expected(space: int, left: int) -> int:
        """Places of ``space`` that the ``left`` shortest pieces would fill, longest first."""
        filled = 0
        for _ in range(8):
            left = bisect_right(rising, space - filled, 0, left) - 1
            if left < 0:
                break
            filled += rising[left]
        return filled

    for done, i in enumerate(order.tolist()):
        length = int(lengths[i])
        at = bisect_left(free, length)
        if at < len(free):
            space = free[at]
            chosen = room[space].pop()
            if not room[space]:
                del room[space]
                free.pop(at)
        else:
            left = len(rising) - done - 1
            size = min(
                (k for k, c in enumerate(capacities) if c >= length),
                key=lambda k: cost[k] / (length + expected(capacities[k] - length, left)),
            )
            chosen, space = len(used), capacities[size]
            used.append(0)
            opened.append(space)
        bins[i], starts[i] = chosen, used[chosen]
        used[chosen] += length
        space -= length
        if space:
            if space not in room:
                room[space] = []
                insort(free, space)
            room[space].append(chosen)
    final = np.array(capacities)[np.searchsorted(capacities, used)] if used else np.empty(0, np.int64)
    return bins, starts, final[bins] if len(bins) else final


def pack(
    docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, shard_pieces: int = SHARD_PIECES, length: Column | None = None
) -> DataFrame:
    """One row per piece: doc_id, piece_start, piece_length, sequence, sequence_start, sequence_length.

    Lengths count UTF-8 bytes, or what ``length`` gives (for instance
    ``F.col("n_tokens")`` of encoded documents), and one separator per document,
    so a null or empty text takes one place. Rows with the same or no id are
    packed each by itself. Other columns are ignored.
    """
    longest = max(capacities)
    size = F.octet_length("text") if length is None else length
    # Row numbers spread rows with the same or no id; written once, they stay the same when a task runs again.
    lengths = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(size, F.lit(0)) + 1).cast("long").alias("n"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    total = lengths.agg(F.sum(F.ceil(F.col("n") / longest))).first()[0] or 0
    shards = max(1, -(-int(total) // shard_pieces))
    shard = F.pmod(F.xxhash64("row", "piece_start"), F.lit(shards))
    piece_length = F.least(F.col("n") - F.col("piece_start"), F.lit(longest))
    pieces = lengths.select(
        "doc_id", "n", "row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(longest).cast("long"))).alias("piece_start")
    )

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("piece_length", "descending"), ("doc_id", "ascending"), ("piece_start", "ascending")])
        bins, starts, final = best_fit(table["piece_length"].to_numpy(), capacities)
        shard = table["shard"][0].as_py()
        return table.drop_columns("shard").append_column("sequence", pa.array((shard << 32) + bins)).append_column(
            "sequence_start", pa.array(starts)
        ).append_column("sequence_length", pa.array(final))

    return (
        pieces.select("doc_id", "piece_start", piece_length.alias("piece_length"), shard.alias("shard"))
        .groupBy("shard")
        .applyInArrow(
            run,
            "doc_id long, piece_start long, piece_length long, sequence long, sequence_start long, sequence_length long",
        )
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 to 8,192 bytes."""
    return pack(read_table(spark, folder, "documents"))
