"""Daily attendance: registered students against the check-ins of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.timing import utc_date
from riverbed.plans.check_ins import DECODED_CHECK_INS_SQL, decode_check_ins
from riverbed.plans.students import MAP_PARSE_RECORDS_SQL, parsed_students
from riverbed.sources.tables import read_table


def student_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per registered student and school day, present or absent, and one per day and unknown id that checked in.

    School days are the dates with any check-in; their list (one entry per
    calendar day) is a scalar that every registered student is unfolded by.
    """
    register = parsed_students(spark, base_dir).where("id is not null").groupBy("id").agg(F.max(F.struct("seq", "name")).alias("last"))
    messages = decode_check_ins(read_table(spark, base_dir, "check_in_messages"))
    seen = messages.where("valid and has_id and id is not null and check_in_time is not null").select(
        "id", utc_date(F.unix_millis("check_in_time")).alias("day"), "check_in_time"
    )
    days = seen.groupBy("id", "day").agg(
        F.count_distinct("check_in_time").alias("check_ins"), F.min("check_in_time").alias("first_check_in")
    )
    school_days = seen.agg(F.collect_set("day")).scalar()
    expected = register.select("id", F.col("last.name").alias("name"), F.explode(school_days).alias("day"), F.lit(True).alias("registered"))
    status = F.when(F.col("registered").isNull(), "unknown").when(F.col("check_ins").isNull(), "absent").otherwise("present")
    return expected.join(days, ["id", "day"], "full").select(
        "id", "day", "name", status.alias("status"), F.coalesce("check_ins", F.lit(0)).cast("bigint").alias("check_ins"), "first_check_in"
    )


STUDENT_ATTENDANCE_SQL = f"""
WITH r AS (SELECT id, arg_max(coalesce(name, chr(0)), seq) AS name FROM ({MAP_PARSE_RECORDS_SQL}) WHERE id IS NOT NULL GROUP BY 1),
c AS (SELECT id, check_in_time, (check_in_time AT TIME ZONE 'UTC')::DATE AS day FROM ({DECODED_CHECK_INS_SQL})
  WHERE valid AND has_id AND id IS NOT NULL AND check_in_time IS NOT NULL),
d AS (SELECT id, day, count(DISTINCT check_in_time) AS check_ins, min(check_in_time) AS first_check_in FROM c GROUP BY 1, 2),
e AS (SELECT id, name, day FROM r, (SELECT DISTINCT day FROM c))
SELECT coalesce(e.id, d.id) AS id, coalesce(e.day, d.day) AS day, nullif(name, chr(0)) AS name,
  CASE WHEN e.id IS NULL THEN 'unknown' WHEN d.id IS NULL THEN 'absent' ELSE 'present' END AS status,
  coalesce(check_ins, 0) AS check_ins, first_check_in
FROM e FULL JOIN d ON e.id = d.id AND e.day = d.day
"""
