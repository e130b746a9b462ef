"""Jobs over lines of chat text as received on a socket, with their arrival
time. Tokenizer modes are described in :mod:`riverbed.functions.text`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import tokens
from riverbed.functions.timing import floor_to
from riverbed.operators.ranking import top_n
from riverbed.operators.running import Running, running
from riverbed.operators.windows import sliding_counts, span_counts, tasks_for
from riverbed.sources.tables import read_table

ARRIVAL_WINDOW_MS = 5_000
ARRIVAL_SLIDE_MS = 1_000
#: A line gives some ten words, each of which counts in five windows.
LINES_PER_TASK = 20_000


def explode_tokens(lines: DataFrame, mode: str, name: str = "token", keep=()) -> DataFrame:
    """One row per token: ``seq, pos`` (0-based among kept tokens) and the token."""
    return lines.select("seq", *keep, F.posexplode(tokens(F.col("line"), mode)).alias("pos", name)).withColumn(
        "pos", F.col("pos").cast("int")
    )


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def flatmap_tokens(spark: SparkSession, base_dir: str, mode: str = "fields") -> DataFrame:
    """One row per token of each line under ``mode``."""
    return explode_tokens(_lines(spark, base_dir), mode).select("seq", "pos", "token")


def running_word_counts(tok: DataFrame) -> DataFrame:
    """Per token, how many equal tokens came at or before it in (seq, pos)."""
    return running(tok, [Running("count", "count")], ["seq", "pos"], ["word"]).select("seq", "pos", "word", "count")


def word_count_running_table(spark: SparkSession, base_dir: str, mode: str = "words") -> DataFrame:
    """Running count per word over the whole table at once."""
    return running_word_counts(explode_tokens(_lines(spark, base_dir), mode, "word"))


def word_count_running_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per token with the raw splitter (case kept, leading '' kept)."""
    return word_count_running_table(spark, base_dir, "raw")


def _ms(col: str) -> F.Column:
    return F.unix_millis(col)


def sliding_word_counts(lines: DataFrame, mode: str) -> DataFrame:
    """``word, window_end_ms, count`` of 5 s windows every second of arrival time.

    Lines are dealt by second and the counts of a second by word, so that each
    group is complete in one task; the number of tasks follows that of lines.
    """
    tasks = tasks_for(lines.count(), LINES_PER_TASK)
    dealt = lines.withColumn("second", floor_to(_ms("arrival_ts"), ARRIVAL_SLIDE_MS)).repartition(tasks, "second")
    seconds = explode_tokens(dealt, mode, "word", keep=("second",)).groupBy("second", "word").agg(F.count(F.lit(1)).alias("n"))
    ends = [(F.col("second") + ms).alias(name) for name, ms in (("first", ARRIVAL_SLIDE_MS), ("last", ARRIVAL_WINDOW_MS))]
    return span_counts(seconds.select("word", *ends, "n").repartition(tasks, "word"), ["word"], ARRIVAL_SLIDE_MS, "count")


def word_count_sliding_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace-split word counts per 5 s window every second of arrival time."""
    counts = sliding_word_counts(_lines(spark, base_dir), "whitespace")
    return counts.select(
        F.timestamp_millis(F.col("window_end_ms") - ARRIVAL_WINDOW_MS).alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "word",
        "count",
    )


def window_reduce(spark: SparkSession, base_dir: str, size_ms: int = ARRIVAL_WINDOW_MS) -> DataFrame:
    """Per word and 5 s tumbling window, the merged (summed) token count."""
    tok = explode_tokens(_lines(spark, base_dir), "words", "word", keep=("arrival_ts",))
    w = tok.select("word", floor_to(_ms("arrival_ts"), size_ms).alias("__s"), F.lit(1).alias("one"))
    agg = w.groupBy("word", "__s").agg(F.sum("one").cast("bigint").alias("count"))
    return agg.select(
        "word", F.timestamp_millis("__s").alias("window_start"), F.timestamp_millis(F.col("__s") + size_ms).alias("window_end"), "count"
    )


def word_count_sliding_top(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words per 5 s window, every second."""
    counts = sliding_word_counts(_lines(spark, base_dir), "words")
    ranked = top_n(counts, ["window_end_ms"], [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select(
        F.timestamp_millis(F.col("window_end_ms") - ARRIVAL_WINDOW_MS).alias("window_start"), "rank", "word", "count"
    )


def sliding_window_arrival_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per 5 s window every second of arrival time, over the whole table."""
    counts = sliding_counts(_lines(spark, base_dir), [], _ms("arrival_ts"), ARRIVAL_WINDOW_MS, ARRIVAL_SLIDE_MS, "lines")
    return counts.select(
        F.timestamp_millis(F.col("window_end_ms") - ARRIVAL_WINDOW_MS).alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "lines",
    )


def render_word_counts(counts: DataFrame) -> DataFrame:
    """``<word> : <count>`` per row."""
    return counts.select(F.format_string("%s : %d", "word", "count").alias("line"))


WORD_SEP_SQL = "[^A-Za-z0-9_]+"
WS_SQL = "[ \\t\\n\\x0B\\f\\r]"


def _tokens_sql(mode: str) -> str:
    strip = f"regexp_replace(line, '{WORD_SEP_SQL}$', '')"
    if mode == "words":
        return f"list_transform(list_filter(regexp_split_to_array(line, '{WORD_SEP_SQL}'), lambda x: x <> ''), lambda x: lower(x))"
    if mode == "raw":
        return f"CASE WHEN line = '' THEN [''] WHEN {strip} = '' THEN []::VARCHAR[] ELSE regexp_split_to_array({strip}, '{WORD_SEP_SQL}') END"
    if mode == "fields":
        return f"CASE WHEN {strip} = '' THEN []::VARCHAR[] ELSE regexp_split_to_array({strip}, '{WORD_SEP_SQL}') END"
    wstrip = f"regexp_replace(line, '{WS_SQL}+$', '')"
    return f"CASE WHEN line = '' THEN [''] WHEN {wstrip} = '' THEN []::VARCHAR[] ELSE regexp_split_to_array({wstrip}, '{WS_SQL}') END"


def tokens_sql(mode: str) -> str:
    """DuckDB: one row per token: seq, arrival_ts, pos, token."""
    return f"""
SELECT seq, arrival_ts, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS token
FROM (SELECT seq, arrival_ts, {_tokens_sql(mode)} AS t FROM text_lines)
"""


FLATMAP_TOKENS_SQL = f"SELECT seq, pos, token FROM ({tokens_sql('fields')})"


def _running_sql(mode: str) -> str:
    return f"""
SELECT seq, pos, token AS word, count(*) OVER (PARTITION BY token ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS count
FROM ({tokens_sql(mode)})
"""


WORD_COUNT_RUNNING_SQL = _running_sql("words")
WORD_COUNT_RUNNING_RAW_SQL = _running_sql("raw")


def _sliding_sql(mode: str) -> str:
    return f"""
SELECT (floor(floor(epoch_us(arrival_ts) / 1000) / 1000) + i - 5) * 1000 AS s, token AS word, count(*) AS count
FROM ({tokens_sql(mode)}), range(1, 6) r(i) GROUP BY 1, 2
"""


def _ts_sql(ms: str) -> str:
    return f"(to_timestamp(0) + to_microseconds(({ms})::BIGINT * 1000))"


WORD_COUNT_SLIDING_SQL = f"""
SELECT {_ts_sql('s')} AS window_start, {_ts_sql('s + 5000')} AS window_end, word, count FROM ({_sliding_sql('whitespace')})
"""

WINDOW_REDUCE_SQL = f"""
SELECT token AS word, {_ts_sql('floor(floor(epoch_us(arrival_ts) / 1000) / 5000) * 5000')} AS window_start,
  {_ts_sql('floor(floor(epoch_us(arrival_ts) / 1000) / 5000) * 5000 + 5000')} AS window_end, count(*) AS count
FROM ({tokens_sql('words')}) GROUP BY 1, 2, 3
"""

WORD_COUNT_SLIDING_TOP_SQL = f"""
SELECT {_ts_sql('s')} AS window_start, (rn - 1)::INT AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY s ORDER BY count DESC, word) AS rn FROM ({_sliding_sql('words')}))
WHERE rn <= 3
"""

SLIDING_WINDOW_ARRIVAL_SQL = f"""
SELECT {_ts_sql('s')} AS window_start, {_ts_sql('s + 5000')} AS window_end, lines FROM (
  SELECT (floor(floor(epoch_us(arrival_ts) / 1000) / 1000) + i - 5) * 1000 AS s, count(*) AS lines
  FROM text_lines, range(1, 6) r(i) GROUP BY 1)
"""
