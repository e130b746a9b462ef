"""Publish rows as JSON messages to a topic.

``to_json`` renders the value on the executors; null fields are left out,
numbers stay plain decimal and strings are JSON-escaped. With Kafka options
the messages go to the broker; otherwise the topic is a folder of
``key, value`` records, which is what the consumer side reads back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def json_messages(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """``key`` (null) and ``value``: a JSON object of ``fields``
    (JSON name -> column), in the given order."""
    value = F.to_json(F.struct(*[F.col(col).alias(name) for name, col in fields.items()]))
    return df.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def publish(messages: DataFrame, topic: str, *, bootstrap_servers: str | None = None, folder: str | None = None) -> None:
    """Send ``key, value`` messages to ``topic``: Kafka when
    ``bootstrap_servers`` is given, else the topic folder ``<folder>/<topic>``."""
    if bootstrap_servers:
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if folder is None:
        raise ValueError("give bootstrap_servers or a topic folder")
    messages.write.mode("append").parquet(f"{folder.rstrip('/')}/{topic}")


def read_topic_folder(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """The messages published to the topic folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{topic}").select("key", "value")
