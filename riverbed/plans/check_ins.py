"""Jobs over the ``student_check_in`` topic: JSON check-in messages as a
message consumer returns them (key, value bytes, topic, partition, offset,
producer timestamp)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.records import check_in_columns
from riverbed.functions.timing import floor_to
from riverbed.operators.windows import sliding_counts
from riverbed.sources.tables import read_table

#: Column limits of the student table the messages are loaded into.
NAME_MAX = 20
ADDRESS_MAX = 120
BATCH_WINDOW_MS = 10_000
DECODED = ("topic", "partition", "offset", "valid", "id", "name", "age", "address", "check_in_time", "success_ts_ms")


def decode_check_ins(messages: DataFrame, keep=()) -> DataFrame:
    """One typed row per message; see :func:`check_in_columns`."""
    return messages.select("topic", "partition", "offset", *keep, *check_in_columns("value"))


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "check_in_messages")


def decode_json_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded check-ins with a ``valid`` flag for payloads that are not a JSON object."""
    return decode_check_ins(_messages(spark, base_dir)).select(*DECODED)


def loadable(decoded: DataFrame) -> DataFrame:
    """Valid check-ins with an id, a name and a check-in time."""
    return decoded.where(F.col("valid") & F.col("has_id") & F.col("name").isNotNull() & F.col("check_in_time").isNotNull())


def within_limits() -> F.Column:
    """Name and address fit the target table's columns."""
    return (F.length("name") <= NAME_MAX) & (F.col("address").isNull() | (F.length("address") <= ADDRESS_MAX))


def keyed_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per student id in 100 ms windows every 10 ms of success time."""
    d = decode_check_ins(_messages(spark, base_dir)).where(
        F.col("valid") & F.col("has_id") & F.col("success_ts_ms").isNotNull()
    )
    return sliding_counts(d, ["id"], F.col("success_ts_ms"), 100, 10, "view_count").select("id", "window_end_ms", "view_count")


def _timed(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    d = decode_check_ins(_messages(spark, base_dir), keep)
    return d.where(F.col("valid") & F.col("check_in_time").isNotNull())


def window_all_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every check-in with the number of check-ins in its millisecond.

    The counts come from a partially aggregated ``groupBy`` and are joined
    back, so a millisecond holding a large share of the rows is collapsed
    map-side and its join is split by adaptive skew handling, instead of
    landing in one window task.
    """
    d = _timed(spark, base_dir).withColumn("__ms", F.unix_millis("check_in_time"))
    counts = d.groupBy("__ms").agg(F.count(F.lit(1)).alias("window_count"))
    return d.join(counts, "__ms").select("topic", "partition", "offset", "id", "check_in_time", "window_count")


def window_all_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-empty 10 s window of check-ins as one list of ids."""
    d = _timed(spark, base_dir).withColumn("__end", floor_to(F.unix_millis("check_in_time"), BATCH_WINDOW_MS) + BATCH_WINDOW_MS)
    agg = d.groupBy("__end").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("check_in_time", "partition", "offset", "id"))).alias("__rows"),
    )
    return agg.select(F.col("__end").alias("window_end_ms"), "n", F.transform("__rows", lambda r: r["id"]).alias("ids"))


def check_in_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 10 s window: messages, max and mean delivery lag, and replays.

    A replay is a message whose bytes equal those of a message with a smaller
    (partition, offset). Each window's replays are its messages less the
    first copies it holds; the first copy of every payload is a ``min``
    aggregate, so even a payload sent very many times is reduced map-side.
    """
    d = _timed(spark, base_dir, keep=("value", "timestamp")).withColumn(
        "window_end_ms", floor_to(F.unix_millis("check_in_time"), BATCH_WINDOW_MS) + BATCH_WINDOW_MS
    )
    per_window = d.groupBy("window_end_ms").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.unix_millis("timestamp") - F.unix_millis("check_in_time")).alias("max_lag_ms"),
        F.avg(F.unix_millis("timestamp") - F.unix_millis("check_in_time")).alias("avg_lag_ms"),
    )
    firsts = (
        d.groupBy("value").agg(F.min(F.struct("partition", "offset", "window_end_ms")).alias("__first"))
        .groupBy(F.col("__first.window_end_ms").alias("window_end_ms"))
        .agg(F.count(F.lit(1)).alias("__firsts"))
    )
    return per_window.join(firsts, "window_end_ms", "left").select(
        "window_end_ms", "n", "max_lag_ms", "avg_lag_ms",
        (F.col("n") - F.coalesce("__firsts", F.lit(0))).alias("n_replays"),
    )


def latest_per_student(decoded: DataFrame) -> DataFrame:
    """One row per id: fields of its latest check-in and its message count."""
    used = decoded.where(F.col("valid") & F.col("has_id") & F.col("check_in_time").isNotNull())
    agg = used.groupBy("id").agg(
        F.max(F.struct("check_in_time", "partition", "offset", "name", "age", "address")).alias("__l"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    return agg.select(
        "id", F.col("__l.name").alias("name"), F.col("__l.age").alias("age"), F.col("__l.address").alias("address"),
        F.col("__l.check_in_time").alias("check_in_time"), "n_messages",
    )


def student_latest_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest check-in per student, computed over the whole topic at once."""
    return latest_per_student(decode_check_ins(_messages(spark, base_dir)))


def connect_flatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student lines with a prefix, merged with check-ins of odd ids."""
    lines = read_table(spark, base_dir, "student_lines").select(
        F.lit(1).alias("side"),
        F.concat(F.lit("lines:"), F.col("seq").cast("string")).alias("src"),
        F.concat(F.lit("Add prefix : "), F.col("line")).alias("text"),
    )
    msgs = decode_check_ins(_messages(spark, base_dir)).where(F.col("valid") & (F.col("id") % 2 != 0)).select(
        F.lit(2).alias("side"),
        F.format_string("msg:%d:%d", "partition", "offset").alias("src"),
        "id", "name", "age", "address",
    )
    return lines.unionByName(msgs, allowMissingColumns=True).select("side", "src", "text", "id", "name", "age", "address")


def _ts_sql(ms: str) -> str:
    return f"(to_timestamp(0) + to_microseconds(({ms}) * 1000))"


DECODED_CHECK_INS_SQL = f"""
WITH raw AS (
  SELECT topic, "partition", "offset", value, "timestamp", try(decode(value)) AS s FROM check_in_messages),
j AS (
  SELECT *, CASE WHEN s IS NULL THEN false WHEN NOT json_valid(s) THEN false ELSE json_type(s) = 'OBJECT' END AS valid
  FROM raw),
f AS (
  SELECT *,
    CASE WHEN valid THEN json_type(s, '$.id') END AS id_t, CASE WHEN valid THEN json_extract_string(s, '$.id') END AS id_s,
    CASE WHEN valid THEN json_type(s, '$.age') END AS age_t, CASE WHEN valid THEN json_extract_string(s, '$.age') END AS age_s
  FROM j)
SELECT topic, "partition", "offset", valid, value, "timestamp",
  CASE WHEN NOT valid THEN NULL
       WHEN id_t IN ('BIGINT', 'UBIGINT') THEN coalesce(TRY_CAST(id_s AS INTEGER), 0)
       WHEN id_t = 'VARCHAR' AND regexp_full_match(id_s, '[0-9]+') THEN coalesce(TRY_CAST(id_s AS INTEGER), 0)
       ELSE 0 END AS id,
  CASE WHEN valid THEN id_t IN ('BIGINT', 'UBIGINT') OR (id_t = 'VARCHAR' AND regexp_full_match(id_s, '[0-9]+')) ELSE false END AS has_id,
  CASE WHEN valid AND json_type(s, '$.name') = 'VARCHAR' THEN json_extract_string(s, '$.name') END AS name,
  CASE WHEN NOT valid THEN NULL
       WHEN age_t IN ('BIGINT', 'UBIGINT') THEN coalesce(TRY_CAST(age_s AS INTEGER), 0)
       WHEN age_t = 'VARCHAR' AND regexp_full_match(age_s, '[0-9]+') THEN coalesce(TRY_CAST(age_s AS INTEGER), 0)
       ELSE 0 END AS age,
  CASE WHEN valid AND json_type(s, '$.address') = 'VARCHAR' THEN json_extract_string(s, '$.address') END AS address,
  CASE WHEN valid THEN {_ts_sql("TRY_CAST(json_extract_string(s, '$.checkInTime') AS BIGINT)")} END AS check_in_time,
  CASE WHEN valid THEN TRY_CAST(json_extract_string(s, '$.successTimeStamp') AS BIGINT) END AS success_ts_ms
FROM f
"""

DECODE_JSON_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", valid, id, name, age, address, check_in_time, success_ts_ms
FROM ({DECODED_CHECK_INS_SQL})
"""

KEYED_SLIDING_COUNTS_SQL = f"""
SELECT id, ((floor(success_ts_ms / 10) + i) * 10)::BIGINT AS window_end_ms, count(*) AS view_count
FROM ({DECODED_CHECK_INS_SQL}), range(1, 11) r(i)
WHERE valid AND has_id AND success_ts_ms IS NOT NULL GROUP BY 1, 2
"""

WINDOW_ALL_ROWS_SQL = f"""
SELECT topic, "partition", "offset", id, check_in_time,
  count(*) OVER (PARTITION BY floor(epoch_us(check_in_time) / 1000)) AS window_count
FROM ({DECODED_CHECK_INS_SQL}) WHERE valid AND check_in_time IS NOT NULL
"""

WINDOW_ALL_BATCHES_SQL = f"""
SELECT (floor(floor(epoch_us(check_in_time) / 1000) / 10000) * 10000 + 10000)::BIGINT AS window_end_ms, count(*) AS n,
  list(id ORDER BY check_in_time, "partition", "offset") AS ids
FROM ({DECODED_CHECK_INS_SQL}) WHERE valid AND check_in_time IS NOT NULL GROUP BY 1
"""

CHECK_IN_DELIVERY_LAG_SQL = f"""
SELECT (floor(floor(epoch_us(check_in_time) / 1000) / 10000) * 10000 + 10000)::BIGINT AS window_end_ms, count(*) AS n,
  max(floor(epoch_us("timestamp") / 1000) - floor(epoch_us(check_in_time) / 1000)) AS max_lag_ms,
  avg(floor(epoch_us("timestamp") / 1000) - floor(epoch_us(check_in_time) / 1000)) AS avg_lag_ms,
  count(*) FILTER (WHERE rn > 1) AS n_replays
FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS rn
      FROM ({DECODED_CHECK_INS_SQL}) WHERE valid AND check_in_time IS NOT NULL)
GROUP BY 1
"""

STUDENT_LATEST_UPSERT_SQL = f"""
SELECT id, l.name AS name, l.age AS age, l.address AS address, l.t AS check_in_time, n_messages FROM (
  SELECT id, max(struct_pack(t := check_in_time, p := "partition", o := "offset", name := name, age := age, address := address)) AS l,
    count(*) AS n_messages
  FROM ({DECODED_CHECK_INS_SQL}) WHERE valid AND has_id AND check_in_time IS NOT NULL GROUP BY id)
"""

CONNECT_FLATMAP_SQL = f"""
SELECT 1 AS side, 'lines:' || seq AS src, 'Add prefix : ' || line AS text, NULL::INTEGER AS id, NULL::VARCHAR AS name,
  NULL::INTEGER AS age, NULL::VARCHAR AS address FROM student_lines
UNION ALL
SELECT 2, 'msg:' || "partition" || ':' || "offset", NULL, id, name, age, address
FROM ({DECODED_CHECK_INS_SQL}) WHERE valid AND id % 2 <> 0
"""
