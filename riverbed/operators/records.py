"""Record-at-a-time operators: masks, projections, keys, routes and unions.

None of these shuffles except :func:`key_by`, which hash-partitions by the
key on purpose so later per-key work finds its rows together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mask_column(df: DataFrame, column: str, mask: str) -> DataFrame:
    """Replace ``column`` with the constant ``mask`` in every row."""
    return df.withColumn(column, F.lit(mask))


def project_positions(df: DataFrame, positions: Sequence[int], keep: Sequence[str] = ()) -> DataFrame:
    """Columns by 0-based position, in the given order, after ``keep``."""
    names = df.columns
    picked = [names[i] for i in positions]
    return df.select(*keep, *[c for c in picked if c not in keep])


def key_by(df: DataFrame, key: Column, name: str = "key", default=0, partitions: int | None = None) -> DataFrame:
    """Attach ``key`` (``default`` where it is null) and co-locate rows by it.

    Use it only when no aggregate follows: a ``groupBy`` would shuffle by its
    own keys anyway.
    """
    keyed = df.withColumn(name, F.coalesce(key, F.lit(default)))
    if partitions:
        return keyed.repartition(partitions, name)
    return keyed.repartition(name)


def tag_routes(df: DataFrame, routes: Mapping[str, Column], name: str = "tags") -> DataFrame:
    """``tags ARRAY<STRING>``: the route names whose condition holds."""
    arr = F.array(*[F.when(cond, F.lit(route)) for route, cond in routes.items()])
    return df.withColumn(name, F.coalesce(F.array_compact(arr), F.array().cast("array<string>")))


def select_routes(df: DataFrame, names: Sequence[str], tags: str = "tags", route: str = "route") -> DataFrame:
    """One row per (row, requested route it carries)."""
    wanted = F.array(*[F.lit(n) for n in names])
    return (
        df.where(F.arrays_overlap(F.col(tags), wanted))
        .withColumn(route, F.explode(F.array_intersect(F.col(tags), wanted)))
        .drop(tags)
    )


def write_routes(df: DataFrame, path: str, route: str = "route", mode: str = "errorifexists") -> None:
    """Write each route to its own folder ``<path>/route=<name>``; ``path`` must be new."""
    df.write.mode(mode).partitionBy(route).parquet(path)


def union_all(inputs: Sequence[DataFrame], name: str = "input") -> DataFrame:
    """Bag union of same-typed inputs, each row tagged with its input index."""
    if not inputs:
        raise ValueError("union_all needs at least one input")
    tagged = [d.select(F.lit(i).cast("int").alias(name), *d.columns) for i, d in enumerate(inputs)]
    out = tagged[0]
    for d in tagged[1:]:
        out = out.unionByName(d)
    return out


def even_to_records(df: DataFrame, n: str, mask: str) -> DataFrame:
    """Zero or one record per number: an even ``n`` becomes
    ``(id=n, name='name<n>', age=n, address=mask)``; odd and null ``n`` give none."""
    return df.where(F.col(n) % 2 == 0).select(
        F.col(n).cast("int").alias("id"),
        F.concat(F.lit("name"), F.col(n).cast("string")).alias("name"),
        F.col(n).cast("int").alias("age"),
        F.lit(mask).alias("address"),
    )
