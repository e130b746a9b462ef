"""Message topics: a Kafka topic, or a folder of records with the same
columns (``key, value, topic, partition, offset, timestamp, timestampType``)
where no broker is reachable. Everything after the read is shared."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.tables import CHECK_IN_MESSAGES, KEEP_OLD_FILES

#: Where to start: "earliest", "latest", the first offset of each partition, or a time.
Start = str | Mapping[int, int] | datetime


def kafka_start(topic: str, start: Start) -> dict[str, str]:
    """The options of the Kafka source for a start position."""
    if isinstance(start, datetime):
        return {"startingTimestamp": str(int(start.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
    if isinstance(start, Mapping):
        return {"startingOffsets": json.dumps({topic: {str(k): v for k, v in start.items()}})}
    return {"startingOffsets": start}


def first_offsets(records: DataFrame, start: Start) -> DataFrame:
    """``partition, first_offset`` for a start position, from the records that are there now.

    A time stands for a partition's least offset at or after it, whatever the times of later
    records; without one, only records added later count. Partitions not listed start at their first record.
    """
    if start == "earliest":
        return records.sparkSession.createDataFrame([], "partition int, first_offset bigint")
    if isinstance(start, Mapping):
        return records.sparkSession.createDataFrame(list(start.items()), "partition int, first_offset bigint")
    ends = F.max("offset") + 1
    if isinstance(start, datetime):
        due = F.col("timestamp") >= F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)))
        return records.groupBy("partition").agg(F.coalesce(F.min(F.when(due, F.col("offset"))), ends).alias("first_offset"))
    if start != "latest":
        raise ValueError("start is 'earliest', 'latest', an offset for each partition, or a time")
    return records.groupBy("partition").agg(ends.alias("first_offset"))


def from_first_offsets(records: DataFrame, first: DataFrame) -> DataFrame:
    """The records, of a table or a stream, from each partition's first offset on."""
    return records.join(first, "partition", "left").where(F.col("first_offset").isNull() | (F.col("offset") >= F.col("first_offset"))).drop("first_offset")


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    *,
    bootstrap_servers: str | None = None,
    starting: Start = "latest",
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
    kafka_options: dict | None = None,
) -> DataFrame:
    """A topic as a stream of consumer records.

    With ``bootstrap_servers`` the Kafka source is used, starting at
    ``starting`` (``latest``: only records added after the first start;
    ``earliest``; offsets; or a time); consumed offsets per partition are tracked in the query's
    checkpoint. Otherwise ``folder`` holds the topic's records as Parquet
    files, read in landing order from the first file.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .options(**kafka_start(topic, starting))
        )
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if folder is None:
        raise ValueError("give bootstrap_servers or a folder of topic records")
    reader = spark.readStream.schema(CHECK_IN_MESSAGES).option("maxFileAge", KEEP_OLD_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).where(F.col("topic") == topic)


def topic_text(records: DataFrame) -> DataFrame:
    """Record metadata with key and value decoded as UTF-8 (invalid bytes
    replaced by U+FFFD; null stays null)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
    )
