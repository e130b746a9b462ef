"""Quality rules as a ledger of measurements and failure bits.

Every document is measured once. Each rule owns one bit of ``failed``, so a
policy is a bit mask, a decision is one bitwise AND, and what a policy would
keep without one of its rules is counted from the ledger without reading a text
again. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import WHITE_SPACE, read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5

#: Rules by name, each true for a document that fails it; a rule's place is its bit and never changes.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 1.5 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines and n_dup_lines > 2",
    "long_words": "word_chars > 40 * n_words",
}
BASE = ("few_words", "repeated_windows")
#: Versions of the policy: the rules that each enforces.
POLICIES = {
    1: BASE,
    2: (*BASE, "symbols", "capitals", "repeated_lines", "long_words"),
}
POLICY = 2


def mask(names: tuple[str, ...]) -> int:
    order = list(RULES)
    return sum(1 << order.index(n) for n in names)


def _repeated_words() -> tuple[Column, Column]:
    """The windows sorted by hash with their places, and from those the places of windows that occur twice or more."""
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = F.filter(
        F.transform(
            "placed",
            lambda e, k: F.when(
                (F.get("placed", k - 1)["h"] == e["h"]).eqNullSafe(True) | (F.get("placed", k + 1)["h"] == e["h"]).eqNullSafe(True),
                e["i"],
            ),
        ),
        lambda i: i.isNotNull(),
    )
    return placed, same


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed``, with one bit for each rule that a document fails.

    A null text has no words. Words are split at ASCII white space.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    count_of = lambda chars: (F.length("t") - F.length(F.translate("t", chars, ""))).cast("long")
    lines = docs.select(F.col("doc_id").alias("doc_id"), text.alias("t")).select(
        "doc_id",
        "t",
        F.btrim("t", F.lit(WHITE_SPACE)).alias("trimmed"),
        F.filter(F.split("t", "\n"), has_word).alias("lines"),
    )
    split = lines.select(
        "doc_id",
        (F.length("t") - count_of(WHITE_SPACE)).alias("word_chars"),
        count_of(SYMBOLS).alias("n_symbols"),
        count_of(CAPITALS).alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", SPACES)).alias("words"),
    )
    n = F.size("words")
    windows = F.when(
        n >= WINDOW,
        F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = split.withColumn("windows", windows).withColumn("n_words", n.cast("long")).drop("words")
    placed, same = _repeated_words()
    # Most texts repeat no window; only the others are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    found = hashed.withColumn("placed", F.when(repeats, placed)).withColumn("same", F.when(repeats, F.array_sort(same)))
    covered = F.aggregate(
        "same",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )
    n_repeat_words = F.when(F.col("same").isNull(), F.lit(0).cast("long")).otherwise(covered).alias("n_repeat_words")
    row = F.struct("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", n_repeat_words, "n_capitals", "n_lines")
    # A generated row keeps later filters from being pushed into, and repeating, the measurements.
    measured = found.select(F.inline(F.array(row)))
    failed = F.lit(0)
    for bit, rule in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)))
    return measured.withColumn("failed", failed)


def decide(measured: DataFrame, policy: int = POLICY) -> DataFrame:
    """The ledger with ``base_failed`` and with ``kept`` by one version of the policy."""
    fails = lambda names: F.col("failed").bitwiseAND(F.lit(mask(names))) != 0
    return measured.withColumn("base_failed", fails(BASE)).withColumn("kept", ~fails(POLICIES[policy]))


def ablation(measured: DataFrame, policy: int = POLICY) -> DataFrame:
    """For each rule of a policy: n_failed documents, and n_alone that fail no other rule of it."""
    enforced = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = measured.groupBy(enforced.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]]))
    each = counts.select("bits", "n", rules.alias("r")).where(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)
    return each.groupBy("r.rule").agg(
        F.sum("n").alias("n_failed"), F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_alone")
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their measurements, failed rules and the current policy's decision."""
    return decide(ledger(read_table(spark, folder, "documents")))
