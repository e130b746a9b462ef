"""Record operators on small inputs built here."""

from __future__ import annotations

from decimal import Decimal

from riverbed.functions.records import ADDRESS_MASK
from riverbed.operators.records import even_to_records, project_positions, union_all
from riverbed.sources.tables import sequence


def test_sequence_includes_both_ends_and_even_numbers_become_records(spark):
    seq = sequence(spark, 1, 20, 3)
    assert [r["value"] for r in seq.orderBy("value").collect()] == list(range(1, 21))
    recs = even_to_records(seq, "value", ADDRESS_MASK).orderBy("id").collect()
    assert [(r["id"], r["name"], r["age"], r["address"]) for r in recs] == [
        (n, f"name{n}", n, ADDRESS_MASK) for n in range(2, 21, 2)
    ]


def test_project_positions_tuple_fixture(spark):
    df = spark.createDataFrame(
        [(w, i, i, Decimal(d)) for w, i, d in (("one", 1, 1), ("two", 2, 0), ("three", 3, 10), ("four", 4, 10))],
        "f0 string, f1 int, f2 bigint, f3 decimal(38,18)",
    )
    got = [(r["f1"], int(r["f3"])) for r in project_positions(df, [1, 3]).collect()]
    assert got == [(1, 1), (2, 0), (3, 10), (4, 10)]


def test_union_all_self_union_doubles(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "seq bigint, line string")
    out = union_all([df, df]).collect()
    assert len(out) == 6
    assert sorted((r["input"], r["seq"]) for r in out) == [(0, 1), (0, 1), (0, 2), (1, 1), (1, 1), (1, 2)]
