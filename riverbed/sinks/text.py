"""One rendered text line per result row, written in parallel.

A batch write goes through Spark's output committer (a job's files appear
together or not at all); the streaming form uses the file sink, whose
commit log makes each micro-batch's files appear exactly once even when a
batch is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write ``column`` as UTF-8, line-feed ended text files under ``path``."""
    lines.select(column).write.mode("errorifexists").option("lineSep", "\n").text(path)


def start_line_stream(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, column: str = "line"):
    """Stream ``column`` into text files under ``path``, exactly once per batch."""
    return (
        lines.select(column).writeStream.format("text")
        .option("path", path).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines written under ``path``."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
