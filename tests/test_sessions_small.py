"""Sessions and database statements against results written by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbed.operators.sessions import session_buckets, sessions
from riverbed.sinks.jdbc import create_statement, load_id_of


def found(spark, rows, gap, least):
    df = spark.createDataFrame(rows, "user long, t long, gap long")
    return sorted(tuple(r) for r in sessions(session_buckets(df, "user", "t", gap, least), "user").collect())


def test_rows_one_gap_apart_share_a_session(spark):
    rows = [(1, 5, 0), (1, 15, 0), (1, 25, 0), (1, 36, 0), (2, 15, 0), (2, 15, 0), (2, -1, 0)]
    assert found(spark, rows, F.lit(10), 10) == [(1, 5, 35, 3), (1, 36, 46, 1), (2, -1, 9, 1), (2, 15, 25, 2)]


def test_an_earlier_long_gap_outlasts_later_short_ones(spark):
    rows = [(1, 0, 100), (1, 20, 10), (1, 95, 10), (1, 105, 10), (1, 116, 10)]
    assert found(spark, rows, F.col("gap"), 10) == [(1, 0, 115, 4), (1, 116, 126, 1)]


def test_database_statements_follow_the_dialect():
    assert "row_id BIGINT AUTO_INCREMENT PRIMARY KEY" in create_statement("jdbc:mysql://host/shop", "student")
    assert "GENERATED ALWAYS AS IDENTITY" in create_statement("jdbc:postgresql://host/shop", "student")
    assert load_id_of("/a") != load_id_of("/b") and len(load_id_of("/a")) == 16
