"""Stream jobs over lines of chat text: running word counts carried across
micro-batches, and word or line counts per sliding window of arrival time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.running import Running
from riverbed.operators.windows import tasks_for
from riverbed.plans.text import LINES_PER_TASK, explode_tokens, render_word_counts
from riverbed.session import scratch_path
from riverbed.sinks.text import read_lines, write_lines
from riverbed.sources.tables import read_table_stream
from riverbed.streaming.ordered import BatchSnapshots, run_to_end
from riverbed.streaming.running import running_stream_rows, start_running_stream


def start_word_count_running(lines: DataFrame, root: str, mode: str = "words", trigger: dict | None = None):
    """Per token, the count of equal tokens so far; per-word totals are
    carried from batch to batch, so counts continue across restarts."""
    return start_running_stream(
        lines, root, [Running("count", "count")], ["seq", "pos"], ["word"],
        prepare=lambda batch: explode_tokens(batch, mode, "word"), trigger=trigger,
    )


def running_counts_result(spark: SparkSession, root: str) -> DataFrame:
    rows = running_stream_rows(spark, root)
    if rows is None:
        return spark.createDataFrame([], "seq bigint, pos int, word string, count bigint")
    return rows.select("seq", "pos", "word", "count")


def word_count_running(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count per lower-cased word over the text stream."""
    root = root or scratch_path(spark, "word_count_running")
    run_to_end(start_word_count_running(read_table_stream(spark, base_dir, "text_lines", max_files_per_trigger), root))
    return running_counts_result(spark, root)


def start_second_counts(
    lines: DataFrame, root: str, by: tuple[str, ...] = (), trigger: dict | None = None, prepare: Callable[[DataFrame], DataFrame] | None = None
):
    """Adds up lines, or the rows that ``prepare`` makes of them, per ``second`` of arrival and ``by``.

    Each micro-batch writes only its own counts, one row per second and group.
    They are additions, so a row counts however late its batch is, and what is
    read while the query runs is up to date for all windows, open ones too.
    """
    snaps = BatchSnapshots(lines.sparkSession, root)

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("second", F.date_trunc("second", "arrival_ts"))
        if prepare:
            # All lines of a second in one task, and as many tasks as the lines need.
            rows = prepare(rows.repartition(tasks_for(batch.count(), LINES_PER_TASK), "second"))
        snaps.write("seconds", batch_id, rows.groupBy("second", *by).agg(F.count(F.lit(1)).alias("n")))

    stream = lines.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/_checkpoint")
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def window_totals(spark: SparkSession, root: str, name: str, by: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """``window_start, window_end``, ``by`` (names and types) and the count ``name`` of every 5 s window, each second, as of now."""
    snaps = BatchSnapshots(spark, root)
    if snaps.batches("seconds"):
        seconds = snaps.read_all("seconds")
    else:
        seconds = spark.createDataFrame([], ", ".join(["second timestamp", *map(" ".join, by), "n bigint"]))
    groups = [column for column, _ in by]
    if groups:
        # A group's windows are then added up without another exchange.
        seconds = seconds.repartition(tasks_for(seconds.count()), *groups)
    totals = seconds.groupBy("second", *groups).agg(F.sum("n").alias("n"))
    first = F.col("second") - F.expr("INTERVAL 4 SECONDS")
    spread = totals.withColumn("window_start", F.explode(F.sequence(first, F.col("second"), F.expr("INTERVAL 1 SECOND"))))
    return spread.groupBy("window_start", *groups).agg(F.sum("n").alias(name)).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 5 SECONDS")).alias("window_end"), *groups, name
    )


def start_sliding_window_arrival(lines: DataFrame, root: str, trigger: dict | None = None):
    """Lines per second of arrival time, for 5 s windows every second."""
    return start_second_counts(lines, root, trigger=trigger)


def sliding_window_arrival(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line counts per sliding arrival-time window, as the running query leaves them."""
    root = root or scratch_path(spark, "sliding_window_arrival")
    run_to_end(start_sliding_window_arrival(read_table_stream(spark, base_dir, "text_lines", max_files_per_trigger), root))
    return window_totals(spark, root, "lines")


def start_word_count_sliding(lines: DataFrame, root: str, trigger: dict | None = None):
    """Whitespace-split words per second of arrival time, for 5 s windows every second."""
    return start_second_counts(lines, root, ("word",), trigger, lambda batch: explode_tokens(batch, "whitespace", "word", keep=("second",)))


def word_count_sliding(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts of the last 5 s of arrival time, every second, from the stream."""
    root = root or scratch_path(spark, "word_count_sliding")
    run_to_end(start_word_count_sliding(read_table_stream(spark, base_dir, "text_lines", max_files_per_trigger), root))
    return window_totals(spark, root, "count", (("word", "string"),))


def sink_text_lines(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Word counts rendered as ``<word> : <count>`` lines, written and read back."""
    from riverbed.plans.text import word_count_running_table

    path = out_path or scratch_path(spark, "sink_text_lines")
    write_lines(render_word_counts(word_count_running_table(spark, base_dir)), path)
    return read_lines(spark, path)


def _sink_text_lines_sql() -> str:
    from riverbed.plans.text import WORD_COUNT_RUNNING_SQL

    return f"SELECT word || ' : ' || count AS line FROM ({WORD_COUNT_RUNNING_SQL})"


SINK_TEXT_LINES_SQL = _sink_text_lines_sql()
