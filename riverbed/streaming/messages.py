"""Stream jobs over the check-in topic: consume it, and load validated
check-ins into the student table in 10-second batches."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.timing import floor_to
from riverbed.plans.check_ins import ADDRESS_MAX, BATCH_WINDOW_MS, NAME_MAX, decode_check_ins
from riverbed.session import scratch_path
from riverbed.sinks import jdbc
from riverbed.sources.tables import read_table, read_table_stream
from riverbed.sources.topic import Start, first_offsets, from_first_offsets, topic_text
from riverbed.streaming.ordered import BatchSnapshots, run_to_end

TOPIC = "student_check_in"
TOPIC_TEXT = "topic string, partition int, offset bigint, timestamp timestamp, key_text string, value_text string"
#: Where the topic is read again from unless told otherwise.
REREAD_FROM = datetime(2026, 11, 4, tzinfo=timezone.utc)
#: Outcome of a row that was inserted (other outcomes name the failed rule).
LOADED = "loaded"


def start_topic_landing(records: DataFrame, root: str, trigger: dict | None = None):
    """Consume records into ``<root>/records`` with their text decoded; the
    file sink and the checkpoint's per-partition offsets make a restart
    continue after the last processed offset."""
    return (
        topic_text(records).writeStream.format("parquet")
        .option("path", f"{root}/records").option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def source_topic(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The check-in topic consumed from its earliest record as text messages."""
    root = root or scratch_path(spark, "source_topic")
    records = read_table_stream(spark, base_dir, "check_in_messages", max_files_per_trigger)
    run_to_end(start_topic_landing(records, root))
    return spark.read.parquet(f"{root}/records").select("topic", "partition", "offset", "timestamp", "key_text", "value_text")


def source_topic_from_time(
    spark: SparkSession, base_dir: str, start: Start = REREAD_FROM, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The check-in topic consumed again from a chosen position on, as after a faulty load.

    The position is looked up once and kept under ``root``, so a restart goes on
    after the last processed record whatever ``start`` it is given.
    """
    root = root or scratch_path(spark, "source_topic_from_time")
    snaps = BatchSnapshots(spark, root)
    if snaps.read("start", 0) is None:
        snaps.write("start", 0, first_offsets(read_table(spark, base_dir, "check_in_messages"), start))
    records = read_table_stream(spark, base_dir, "check_in_messages", max_files_per_trigger)
    run_to_end(start_topic_landing(from_first_offsets(records, snaps.read("start", 0)), root))
    return spark.read.schema(TOPIC_TEXT).parquet(f"{root}/records")


def student_row_id() -> F.Column:
    """A key unique per consumed record: partition in the high bits, offset below."""
    return F.shiftleft(F.col("partition").cast("bigint"), 40) + F.col("offset")


def rejection_reason(require_id: bool = True) -> F.Column:
    """Why a decoded check-in cannot be loaded, or null when it can."""
    r = F.when(~F.col("valid"), "not a JSON object")
    if require_id:
        r = r.when(~F.col("has_id"), "missing id")
    return (
        r.when(F.col("name").isNull(), "missing name")
        .when(F.col("check_in_time").isNull(), "missing checkInTime")
        .when(F.length("name") > NAME_MAX, f"name longer than {NAME_MAX}")
        .when(F.col("address").isNotNull() & (F.length("address") > ADDRESS_MAX), f"address longer than {ADDRESS_MAX}")
    )


def split_loadable(decoded: DataFrame, require_id: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rows to load, rejected rows with a reason)."""
    checked = decoded.withColumn("reason", rejection_reason(require_id))
    good = checked.where(F.col("reason").isNull()).select(
        student_row_id().alias("row_id"), "name", "age", "address", "check_in_time",
        (floor_to(F.unix_millis("check_in_time"), BATCH_WINDOW_MS) + BATCH_WINDOW_MS).alias("batch_end_ms"),
    )
    bad = checked.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
    return good, bad


def _load(snaps: BatchSnapshots, jdbc_url: str | None, jdbc_table: str, jdbc_props: Mapping[str, str]):
    load_id = jdbc.load_id_of(snaps.root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_check_ins(batch).persist()
        try:
            good, bad = split_loadable(decoded)
            snaps.write("quarantine", batch_id, bad)
            if jdbc_url:
                jdbc.insert_batch(good.select("name", "age", "address"), jdbc_url, jdbc_table, jdbc_props, load_id, batch_id)
            snaps.write("table", batch_id, good)
        finally:
            decoded.unpersist()

    return handle


def start_messages_to_database(
    records: DataFrame,
    root: str,
    trigger: dict | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = "student",
    jdbc_props: Mapping[str, str] | None = None,
):
    """Start loading the topic. With ``jdbc_url`` each micro-batch is also
    inserted (after deleting an earlier attempt of the same batch) into the
    database table, which is created if missing."""
    spark = records.sparkSession
    if jdbc_url:
        jdbc.ensure_table(spark, jdbc_url, jdbc_table, jdbc_props or {})
    snaps = BatchSnapshots(spark, root)
    return (
        records.writeStream.foreachBatch(_load(snaps, jdbc_url, jdbc_table, jdbc_props or {}))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    snaps = BatchSnapshots(spark, root)
    if snaps.last_batch("table") is None:
        return spark.createDataFrame(
            [], "row_id bigint, name string, age int, address string, check_in_time timestamp, batch_end_ms bigint"
        )
    return snaps.read_all("table").select("row_id", "name", "age", "address", "check_in_time", "batch_end_ms")


def messages_to_database(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load validated check-ins from the topic into the student table."""
    root = root or scratch_path(spark, "messages_to_database")
    records = read_table_stream(spark, base_dir, "check_in_messages", max_files_per_trigger)
    run_to_end(start_messages_to_database(records, root))
    return loaded_rows(spark, root)


def sink_jdbc_batch(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Insert decoded check-ins (name, age, address) into the student table;
    rows breaking the column limits are reported instead. Without a database
    at hand the table is a Parquet folder whose writer assigns ``row_id``."""
    from riverbed.sources.tables import read_table

    root = root or scratch_path(spark, "sink_jdbc_batch")
    decoded = decode_check_ins(read_table(spark, base_dir, "check_in_messages"))
    checked = decoded.select(
        student_row_id().alias("row_id"), "name", "age", "address", "topic", "partition", "offset",
        F.coalesce(rejection_reason(require_id=False), F.lit(LOADED)).alias("outcome"),
    )
    # One pass over the messages lands both outcomes: the loaded rows and,
    # in the other partitions, the rows reported with their reason.
    checked.write.mode("errorifexists").partitionBy("outcome").parquet(f"{root}/load")
    landed = spark.read.schema(checked.schema).parquet(f"{root}/load")
    return landed.where(F.col("outcome") == LOADED).select("row_id", "name", "age", "address")




def _loaded_sql(require_id: bool) -> str:
    from riverbed.plans.check_ins import DECODED_CHECK_INS_SQL

    id_rule = "AND has_id" if require_id else ""
    return f"""
SELECT ("partition"::BIGINT << 40) + "offset" AS row_id, name, age, address, check_in_time,
  (floor(epoch_us(check_in_time) / 10000000) * 10000 + 10000)::BIGINT AS batch_end_ms
FROM ({DECODED_CHECK_INS_SQL})
WHERE valid {id_rule} AND name IS NOT NULL AND check_in_time IS NOT NULL AND length(name) <= 20
  AND (address IS NULL OR length(address) <= 120)
"""


MESSAGES_TO_DATABASE_SQL = _loaded_sql(True)
SINK_JDBC_BATCH_SQL = f"SELECT row_id, name, age, address FROM ({_loaded_sql(False)})"
