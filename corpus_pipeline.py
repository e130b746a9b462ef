"""Preparation of the document table for training, stage by stage.

Each stage works on what the one before has kept: documents that the quality
model rejects go, then lines that many documents share, then all but one of
each group of near duplicates, then passages that an earlier document holds;
the rest is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import lines, near_documents, packing, quality_model, substrings
from riverbed.llm.common import read_table, row_key
from riverbed.session import scratch_path


def with_text(rows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from struct ``row`` and a new text; ``n_chars`` follows the text."""
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col(text)}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast("long")
    return rows.select([columns[c].alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are probably neither noisy nor abusive."""
    model = quality_model.fit(docs, read_table(spark, folder, "labels"))
    return with_text(quality_model.score(docs, model).where("bad < 0.5"), docs, "text")


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that ten or more documents hold stay in the first of them only; documents that hold nothing else go."""
    kept = lines.drop_blocked_lines(docs, lines.empty_ledger(spark).insert(docs), keep_first=True)
    return with_text(kept.where("n_dropped = 0 or trim(kept) <> ''"), docs, "kept")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id, once even if its row is repeated."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(row_key("doc_id").alias("key"), F.xxhash64("text").alias("copy"), row.alias("row"))
    first = near_documents.near_duplicates(docs).where("doc_id = class_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key", "copy"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 bytes or more that an earlier one holds; those that hold nothing else go."""
    own = [c if c in ("doc_id", "text", "n_chars") else f"column_{k}" for k, c in enumerate(docs.columns)]
    cut = substrings.without_repeats(docs.toDF(*own)).where("n_removed = 0 or trim(text) <> ''")
    return cut.drop("n_removed").toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_frequent_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written to the shared folder before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    path = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        kept = stage(spark, docs, folder)
        kept.write.parquet(f"{path}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{path}/{number}")
    return STAGES[-1][1](spark, docs, folder)
