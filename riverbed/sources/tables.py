"""Explicit schemas and readers for the raw event tables.

Nothing is inferred: every reader passes the schema below, so a file with a
drifted type fails loudly instead of silently changing a column's type.
A table is addressed as ``<base_dir>/<name>.parquet``, which may be a single
Parquet file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: File streams skip files whose modification time lies this far behind the newest one; copied files can be old.
KEEP_OLD_FILES = "36500d"

USER_BEHAVIOR = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("category_id", IntegerType()),
        StructField("behavior", StringType()),
        StructField("ts_s", LongType()),
    ]
)

CHECK_IN_MESSAGES = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType(), False),
        StructField("partition", IntegerType(), False),
        StructField("offset", LongType(), False),
        StructField("timestamp", TimestampType(), False),
        StructField("timestampType", IntegerType(), False),
    ]
)

STUDENT_LINES = StructType(
    [StructField("seq", LongType(), False), StructField("line", StringType(), False)]
)

EVENT_LINES = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("arrival_ts", TimestampType(), False),
        StructField("line", StringType(), False),
    ]
)

TEXT_LINES = EVENT_LINES

KV_CHANGES = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("key", StringType(), False),
        StructField("ts", TimestampType(), False),
        StructField("value", StringType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "check_in_messages": CHECK_IN_MESSAGES,
    "student_lines": STUDENT_LINES,
    "event_lines": EVENT_LINES,
    "text_lines": TEXT_LINES,
    "kv_changes": KV_CHANGES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one event table as a batch ``DataFrame`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one event table as an unbounded stream of its files.

    A folder is watched as is; a single file is watched through its parent
    folder with a file-name filter, since file streams track folders.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", KEEP_OLD_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def sequence(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """``value BIGINT`` from ``first`` to ``last``, both ends included, generated
    in parallel on the executors."""
    return spark.range(first, last + 1, 1, partitions).withColumnRenamed("id", "value")
