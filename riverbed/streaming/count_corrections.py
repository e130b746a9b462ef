"""Hourly action counts that are published once and then corrected.

An hour's counts are given out as soon as a row at or past its end arrives.
Actions that come later withdraw the count given out last and give a new one,
until the stream is two hours past the hour; from then on they are refused.
Between micro-batches only the counts of hours that can still change are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.running import Running, running
from riverbed.plans.behavior import valid_actions
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table_stream
from riverbed.streaming.ordered import BatchSnapshots, run_to_end

HOUR_S = 3_600
#: Seconds after an hour's end for which its counts are still corrected.
CORRECTED_FOR_S = 7_200
SLICE = ["hour", "behavior"]
COLUMNS = ["hour_start", "behavior", "revision", "op", "n", "cause_seq"]
OPEN = "hour long, behavior string, n long, revision long"


def _closing_rows(slices: DataFrame, kept: DataFrame) -> DataFrame:
    """``hour, cause_seq, refused_seq, ts_s`` for each hour: the first row past its end, the first one past the time for corrections, the hour's last time."""
    none = F.lit(None).cast("long")
    marks = slices.select("hour", "seq", none.alias("settling_seq"), "ts_s")
    marks = marks.unionByName(slices.select(F.col("settled").alias("hour"), none.alias("seq"), F.col("seq").alias("settling_seq"), none.alias("ts_s")))
    marks = marks.unionByName(kept.select("hour", none.alias("seq"), none.alias("settling_seq"), none.alias("ts_s")))
    marks = marks.groupBy("hour").agg(F.min("seq").alias("seq"), F.min("settling_seq").alias("settling_seq"), F.max("ts_s").alias("ts_s"))
    firsts = [Running("cause_seq", "min", F.col("seq")), Running("refused_seq", "min", F.col("settling_seq"))]
    marks = running(marks.withColumn("back", -F.col("hour")), firsts, ["back"], inclusive=False)
    return marks.select("hour", "cause_seq", "refused_seq", "ts_s")


def correct_counts(snaps: BatchSnapshots, corrected_for_s: int = CORRECTED_FOR_S):
    """``foreachBatch`` handler that writes ``changes`` and ``refused`` rows.

    Whether a row comes late depends only on its hour and on where the first row
    past that hour stands. Those places come from a count per hour and behavior,
    so only late rows are put in order.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = snaps.read_carry(batch_id - 1)
        kept = snaps.read("open", batch_id - 1)
        kept = batch.sparkSession.createDataFrame([], OPEN) if kept is None else kept
        hour_end = (F.col("hour") + 1) * HOUR_S
        held = []

        def hold(df: DataFrame) -> DataFrame:
            held.append(df.persist())
            return df

        try:
            rows = hold(valid_actions(batch).where("ts_s >= 0").withColumn("hour", F.floor(F.col("ts_s") / HOUR_S)))
            settled = F.floor((F.col("ts_s") - corrected_for_s) / HOUR_S).alias("settled")
            slices = hold(rows.groupBy(*SLICE, settled).agg(F.count("*").alias("n"), F.min("seq").alias("seq"), F.max("ts_s").alias("ts_s")))
            closing = hold(_closing_rows(slices, kept))
            known = [t for t in (before, closing.agg(F.max("ts_s")).first()[0]) if t is not None]
            newest = max(known, default=-1)

            def is_past(seq: str, end: Column) -> Column:
                return F.coalesce(F.col("seq") > F.col(seq), F.lit(False)) | (end <= F.lit(-1 if before is None else before))

            past = rows.join(closing.select("hour", "cause_seq", "refused_seq"), "hour").where(is_past("cause_seq", hour_end))
            past = hold(past.select(*batch.columns, "hour", is_past("refused_seq", hour_end + corrected_for_s).alias("refused")))
            snaps.write("refused", batch_id, past.where("refused").select(*batch.columns))

            no_revision = F.lit(None).cast("long").alias("revision")
            counts = slices.select(*SLICE, "n", no_revision).unionByName(past.select(*SLICE, F.lit(-1).cast("long").alias("n"), no_revision))
            counts = counts.unionByName(kept).groupBy(*SLICE).agg(F.sum("n").alias("n"), F.max("revision").alias("revision"))
            counts = hold(counts.where("n > 0"))
            given = counts.where(F.col("revision").isNull() & (hour_end <= newest)).join(closing, "hour")
            given = given.select(*SLICE, F.lit(0).cast("long").alias("revision"), "n", "cause_seq", F.lit("give").alias("op"))

            late = running(past.where("not refused").select("seq", *SLICE), [Running("nth", "count")], ["seq"], SLICE)
            last = counts.select(*SLICE, F.col("n").alias("old"), F.coalesce("revision", F.lit(0)).alias("given"))
            late = late.join(last, SLICE, "left").select(
                *SLICE,
                (F.coalesce("given", F.lit(-1)) + F.col("nth")).alias("revision"),
                (F.coalesce("old", F.lit(0)) + F.col("nth")).alias("n"),
                F.col("seq").alias("cause_seq"),
                F.explode(F.array(F.lit("give"), F.lit("withdraw"))).alias("op"),
            )
            late = late.where("op = 'give' or revision > 0").withColumn("n", F.when(F.col("op") == "give", F.col("n")).otherwise(F.col("n") - 1))
            snaps.write("changes", batch_id, given.unionByName(late))

            newer = snaps.read("changes", batch_id).where("op = 'give'").groupBy(*SLICE).agg(F.max("n").alias("new_n"), F.max("revision").alias("new_revision"))
            after = counts.join(newer, SLICE, "full").select(
                *SLICE, F.coalesce("new_n", "n").alias("n"), F.coalesce("new_revision", "revision").alias("revision")
            )
            snaps.write("open", batch_id, after.where(hour_end + corrected_for_s > newest))
            snaps.write_carry(batch_id, newest if known else None)
        finally:
            for df in held:
                df.unpersist()

    return handle


def start_count_corrections(log_stream: DataFrame, root: str, trigger: dict | None = None):
    """Write changes of the hourly counts to ``<root>/changes`` and rows that come too late to ``<root>/refused``."""
    stream = log_stream.writeStream.foreachBatch(correct_counts(BatchSnapshots(log_stream.sparkSession, root)))
    return stream.option("checkpointLocation", f"{root}/_checkpoint").trigger(**(trigger or {"availableNow": True})).start()


def hourly_count_corrections(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every count given out or withdrawn, from the log as a stream in ``seq`` order.

    Hours still running at the end of the input are given with no ``cause_seq``;
    they stay open, so a later run goes on counting them.
    """
    root = root or scratch_path(spark, "hourly_count_corrections")
    run_to_end(start_count_corrections(read_table_stream(spark, base_dir, "user_behavior", max_files_per_trigger), root))
    snaps = BatchSnapshots(spark, root)
    last = snaps.last_batch("open")
    running_hours = (spark.createDataFrame([], OPEN) if last is None else snaps.read("open", last)).where("revision is null")
    found = running_hours.select(*SLICE, F.lit(0).cast("long").alias("revision"), F.lit("give").alias("op"), "n", F.lit(None).cast("long").alias("cause_seq"))
    if last is not None:
        found = found.unionByName(snaps.read_all("changes").drop("batch"))
    return found.withColumn("hour_start", F.timestamp_seconds(F.col("hour") * HOUR_S)).select(*COLUMNS)


HOURLY_COUNT_CORRECTIONS_SQL = """
WITH v AS (SELECT seq, behavior, ts_s, ts_s // 3600 AS hour FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND behavior IS NOT NULL AND ts_s >= 0 AND ts_s < 100000000000),
b AS (SELECT *, max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - (hour + 1) * 3600 AS past FROM v),
k AS (SELECT *, coalesce(past >= 0, false) AS late, row_number() OVER (PARTITION BY hour, behavior ORDER BY seq) AS n,
    count(*) FILTER (coalesce(past < 0, true)) OVER (PARTITION BY hour, behavior) AS in_time
  FROM b WHERE coalesce(past < 7200, true)),
c AS (SELECT hour, behavior, max(n) AS n FROM k WHERE NOT late GROUP BY ALL),
e AS (SELECT c.hour, min(v.seq) AS seq FROM (SELECT DISTINCT hour FROM c) c JOIN (SELECT hour, min(seq) AS seq FROM v GROUP BY hour) v ON v.hour > c.hour GROUP BY ALL),
o AS (SELECT hour, behavior, 0 AS revision, 'give' AS op, n, e.seq AS cause_seq FROM c LEFT JOIN e USING (hour)
  UNION ALL SELECT hour, behavior, n - greatest(in_time, 1), 'give', n, seq FROM k WHERE late
  UNION ALL SELECT hour, behavior, n - greatest(in_time, 1), 'withdraw', n - 1, seq FROM k WHERE late AND n > 1)
SELECT to_timestamp(hour * 3600) AS hour_start, behavior, revision::BIGINT AS revision, op, n, cause_seq FROM o
"""
