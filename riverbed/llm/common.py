"""Helpers shared by the corpus operators: table access and packed columns.

Operators that move many small values (hashes, ids, offsets) through a shuffle
send them as packed binary columns, one row per task and bucket, so a shuffle
costs bytes rather than rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

MIX = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shuffle_buckets(spark: SparkSession, per_partition: int = 4) -> int:
    """Number of hash buckets, a multiple of the shuffle partitions, so that a
    bucket stays small when the cluster is sized for its data."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_buckets(docs: DataFrame, bucket_bytes: int = 4 << 20) -> int:
    """Number of hash buckets for work on all of ``text``: at least :func:`shuffle_buckets`,
    and more for a larger table, so that the text behind a bucket does not grow with it."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_buckets(docs.sparkSession), -(-size // bucket_bytes))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its rows; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind, len(column) + 1 + column.offset)[column.offset :].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), at


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for steps whose results are as large as their input."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def ints(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def pack(values: np.ndarray) -> bytes:
    """Integers as byte planes: the high bytes of similar values compress to almost nothing."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def unpack_all(column: Iterator[bytes], kind: type) -> np.ndarray:
    parts = [unpack(x, kind) for x in column]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def squeeze(data: bytes) -> bytes:
    """Text compressed harder than a shuffle does it, after its length in eight bytes."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    mixed = keys * MIX
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(buckets)).astype(np.int32)


def groups(sorted_values: np.ndarray) -> np.ndarray:
    """Start of each run of equal values, and the length at the end."""
    n = len(sorted_values)
    if not n:
        return np.zeros(1, np.int64)
    starts = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    return np.concatenate(([0], starts, [n]))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each range, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, np.int64)
    first = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - first, lengths)


def row_key(id_column: str, text_column: str = "text"):
    """The id, or for rows without one a hash of the text, which spreads such rows evenly."""
    return F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column))
