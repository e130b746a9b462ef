"""Jobs over space-separated student lines ``id name age address``.

Lines are parsed once into typed columns (see
:func:`riverbed.functions.records.student_columns`); every job keeps the
line's ``seq`` so results can be traced back to their input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.records import ADDRESS_MASK, student_columns
from riverbed.functions.text import ascii_int, tokens
from riverbed.operators import records as rec
from riverbed.operators.rolling import (
    rolling_extreme_keep_first,
    rolling_min_by,
    rolling_sum,
    running_concat,
)
from riverbed.operators.running import Running
from riverbed.sources.tables import read_table

#: Seed string the running fold starts from.
FOLD_SEED = "strat"
#: Separator of merged names and folded records.
MERGE_SEP = " || "


def parse_students(lines: DataFrame) -> DataFrame:
    """``seq, id, name, age, address``: one typed row per line."""
    return lines.select("seq", *student_columns("line"))


def parsed_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_students(read_table(spark, base_dir, "student_lines"))


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull() & F.col("age").isNotNull())


def map_parse_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student line as a typed record, nulls where a field fails."""
    return parsed_students(spark, base_dir)


def map_mask_column(spark: SparkSession, base_dir: str, mask: str = ADDRESS_MASK) -> DataFrame:
    """Every parsed record with its address replaced by ``mask``."""
    return rec.mask_column(parsed_students(spark, base_dir), "address", mask)


def parse_lenient(lines: DataFrame, mask: str = ADDRESS_MASK) -> DataFrame:
    """Lines with at least 3 tokens whose id and age parse; address masked."""
    toks = tokens(F.col("line"), "fields")
    parsed = lines.select(
        "seq",
        ascii_int(F.get(toks, 0)).alias("id"),
        F.get(toks, 1).alias("name"),
        ascii_int(F.get(toks, 2)).alias("age"),
        F.size(toks).alias("__n"),
    )
    return (
        parsed.where((F.col("__n") >= 3) & F.col("id").isNotNull() & F.col("age").isNotNull())
        .select("seq", "id", "name", "age", F.lit(mask).alias("address"))
    )


def flatmap_parse_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient parse: bad or short lines are skipped, the address is masked."""
    return parse_lenient(read_table(spark, base_dir, "student_lines"))


def _with_id(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "student_lines")
    return lines.select("seq", "line", student_columns("line")[0])


def filter_predicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines whose parsed id is even (negative even ids count)."""
    return _with_id(spark, base_dir).where(F.col("id") % 2 == 0).select("seq", "line")


def key_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed records keyed by id (0 for rows without one), co-located by key."""
    keyed = rec.key_by(parsed_students(spark, base_dir), F.col("id"), "key", 0)
    return keyed.select("seq", "key", "id", "name", "age", "address")


def even_odd_routes() -> dict:
    """Route conditions on the parsed id; a null id takes no route."""
    return {"even": F.col("id") % 2 == 0, "odd": F.col("id") % 2 != 0}


def split_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line with route names: ``even``, ``odd`` or none."""
    return rec.tag_routes(_with_id(spark, base_dir), even_odd_routes()).select("seq", "line", "tags")


def select_routes(
    spark: SparkSession, base_dir: str, names: Sequence[str] = ("even", "odd"), out_path: str | None = None
) -> DataFrame:
    """Rows of the requested routes, one per (row, route). Each route is
    written to its own folder ``<out_path>/route=<name>`` (a fresh folder by
    default) and the routes are read back."""
    from riverbed.session import scratch_path

    picked = rec.select_routes(split_tag(spark, base_dir), list(names)).select("seq", "route", "line")
    path = out_path or scratch_path(spark, "routes")
    rec.write_routes(picked, path)
    return spark.read.schema(picked.schema).parquet(path).select("seq", "route", "line")


def union_all(spark: SparkSession, base_dir: str, copies: int = 2) -> DataFrame:
    """The student lines given ``copies`` times, each copy tagged."""
    lines = read_table(spark, base_dir, "student_lines")
    return rec.union_all([lines] * copies).select("input", "seq", "line")


def rolling_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of age per id."""
    df = _complete(parsed_students(spark, base_dir)).select("seq", "id", "age")
    return rolling_sum(df, "id", "age", ["seq"], "age_sum")


def rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running merge per id: names joined, ages and ids added, address on
    the key's first row only."""
    df = _complete(parsed_students(spark, base_dir)).withColumn("key", F.col("id"))
    sums = [Running("id_sum", "sum", F.col("id").cast("bigint")), Running("age_sum", "sum", F.col("age").cast("bigint"))]
    merged = running_concat(df, ["key"], ["seq"], F.coalesce("name", F.lit("null")), MERGE_SEP, "names", specs=sums)
    return merged.select(
        "seq", "key", "id_sum",
        F.when(F.col("__first"), F.col("name")).otherwise(F.col("names")).alias("name"),
        F.col("age_sum").alias("age"),
        F.when(F.col("__first"), F.col("address")).alias("address"),
    )


def render_student(df_cols=("id", "name", "age", "address")):
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df_cols])


def rolling_fold(spark: SparkSession, base_dir: str, seed: str = FOLD_SEED) -> DataFrame:
    """Running fold per id from ``seed``, appending each record as text."""
    df = parsed_students(spark, base_dir).where(F.col("id").isNotNull())
    folded = running_concat(df, ["id"], ["seq"], render_student(), MERGE_SEP, "records")
    return folded.select("seq", "id", F.concat(F.lit(seed + MERGE_SEP), F.col("records")).alias("acc"))


def rolling_min_by_job(spark: SparkSession, base_dir: str, largest: bool = False) -> DataFrame:
    """Per id, the whole record with the least age so far (earliest on ties)."""
    df = _complete(parsed_students(spark, base_dir))
    out = rolling_min_by(df, "id", "age", ["seq"], ["seq", "name", "age", "address"], "best_", largest)
    return out.select(
        "seq",
        "id",
        F.col("best_seq").alias("from_seq"),
        F.col("best_name").alias("name"),
        F.col("best_age").alias("age"),
        F.col("best_address").alias("address"),
    )


def rolling_max_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id, the whole record with the greatest age so far (earliest on ties)."""
    return rolling_min_by_job(spark, base_dir, largest=True)


def rolling_min_job(spark: SparkSession, base_dir: str, largest: bool = False) -> DataFrame:
    """Per id, the least age so far; name and address of the id's first row."""
    df = _complete(parsed_students(spark, base_dir)).select("seq", "id", "name", "age", "address")
    return rolling_extreme_keep_first(df, "id", "age", ["seq"], ["name", "address"], largest)


def rolling_max_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id, the greatest age so far; name and address of the id's first row."""
    return rolling_min_job(spark, base_dir, largest=True)


def union_rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Self-union of the records, then a running merge per id keeping the id."""
    df = _complete(parsed_students(spark, base_dir))
    doubled = rec.union_all([df, df], "copy")
    sums = [Running("age_sum", "sum", F.col("age").cast("bigint"))]
    merged = running_concat(doubled, ["id"], ["seq", "copy"], F.coalesce("name", F.lit("null")), MERGE_SEP, "names", specs=sums)
    return merged.select(
        "seq", "copy", "id", F.col("names").alias("name"), F.col("age_sum").alias("age"),
        F.when(F.col("__first"), F.col("address")).alias("address"),
    )


# DuckDB statements of the same results, used as independent checks.
PARSED_STUDENTS_SQL = """
SELECT seq, line,
  CASE WHEN regexp_full_match(t[1], '[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS id,
  t[2] AS name,
  CASE WHEN regexp_full_match(t[3], '[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS age,
  t[4] AS address
FROM (
  SELECT seq, line,
    CASE WHEN regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*') THEN NULL
         WHEN regexp_replace(line, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END AS t
  FROM student_lines)
"""

MAP_PARSE_RECORDS_SQL = f"SELECT seq, id, name, age, address FROM ({PARSED_STUDENTS_SQL})"

MAP_MASK_COLUMN_SQL = f"SELECT seq, id, name, age, '{ADDRESS_MASK}' AS address FROM ({PARSED_STUDENTS_SQL})"

FLATMAP_PARSE_LENIENT_SQL = f"""
SELECT seq, id, name, age, '{ADDRESS_MASK}' AS address FROM ({PARSED_STUDENTS_SQL})
WHERE id IS NOT NULL AND age IS NOT NULL
"""

FILTER_PREDICATE_SQL = f"SELECT seq, line FROM ({PARSED_STUDENTS_SQL}) WHERE id % 2 = 0"

KEY_BY_SQL = f"SELECT seq, coalesce(id, 0) AS key, id, name, age, address FROM ({PARSED_STUDENTS_SQL})"

SPLIT_TAG_SQL = f"""
SELECT seq, line, CASE WHEN id IS NULL THEN []::VARCHAR[] WHEN id % 2 = 0 THEN ['even'] ELSE ['odd'] END AS tags
FROM ({PARSED_STUDENTS_SQL})
"""

SELECT_ROUTES_SQL = f"""
SELECT seq, CASE WHEN id % 2 = 0 THEN 'even' ELSE 'odd' END AS route, line
FROM ({PARSED_STUDENTS_SQL}) WHERE id IS NOT NULL
"""

UNION_ALL_SQL = """
SELECT 0::INT AS input, seq, line FROM student_lines
UNION ALL SELECT 1::INT AS input, seq, line FROM student_lines
"""

ROLLING_SUM_SQL = f"""
SELECT seq, id, age, sum(age) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS age_sum
FROM ({PARSED_STUDENTS_SQL}) WHERE id IS NOT NULL AND age IS NOT NULL
"""

ROLLING_REDUCE_SQL = f"""
SELECT seq, id AS key,
  sum(id) OVER w::BIGINT AS id_sum,
  CASE WHEN row_number() OVER w = 1 THEN name
       ELSE array_to_string(list(coalesce(name, 'null') ORDER BY seq) OVER w, ' || ') END AS name,
  sum(age) OVER w::BIGINT AS age,
  CASE WHEN row_number() OVER w = 1 THEN address END AS address
FROM ({PARSED_STUDENTS_SQL}) WHERE id IS NOT NULL AND age IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""

ROLLING_FOLD_SQL = f"""
SELECT seq, id,
  'strat' || array_to_string(list(' || ' || coalesce(id::VARCHAR, 'null') || ',' || coalesce(name, 'null') || ','
     || coalesce(age::VARCHAR, 'null') || ',' || coalesce(address, 'null') ORDER BY seq)
     OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING), '') AS acc
FROM ({PARSED_STUDENTS_SQL}) WHERE id IS NOT NULL
"""


def _min_by_sql(direction: str) -> str:
    return f"""
SELECT seq, id, b.s AS from_seq, b.n AS name, b.a AS age, b.d AS address FROM (
  SELECT seq, id, {direction}(struct_pack(a := age, o := {'-' if direction == 'max' else ''}seq, s := seq, n := name, d := address))
    OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b
  FROM ({PARSED_STUDENTS_SQL}) WHERE id IS NOT NULL AND age IS NOT NULL)
"""


ROLLING_MIN_BY_SQL = _min_by_sql("min")
ROLLING_MAX_BY_SQL = _min_by_sql("max")


def _extreme_sql(direction: str) -> str:
    return f"""
SELECT seq, id, first_value(name) OVER w AS name,
  {direction}(age) OVER w AS age, first_value(address) OVER w AS address
FROM ({PARSED_STUDENTS_SQL}) WHERE id IS NOT NULL AND age IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


ROLLING_MIN_SQL = _extreme_sql("min")
ROLLING_MAX_SQL = _extreme_sql("max")

UNION_ROLLING_REDUCE_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_STUDENTS_SQL}) WHERE id IS NOT NULL AND age IS NOT NULL),
d AS (SELECT *, 0 AS copy FROM p UNION ALL SELECT *, 1 AS copy FROM p)
SELECT seq, copy::INT AS copy, id,
  array_to_string(list(coalesce(name, 'null') ORDER BY seq, copy) OVER w, ' || ') AS name,
  sum(age) OVER w::BIGINT AS age,
  CASE WHEN row_number() OVER w = 1 THEN address END AS address
FROM d WINDOW w AS (PARTITION BY id ORDER BY seq, copy ROWS UNBOUNDED PRECEDING)
"""
