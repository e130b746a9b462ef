"""Properties of the core operators on generated inputs, and plan checks."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbed.operators.running import Running, running
from riverbed.operators.windows import sliding_counts

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-50, 50)), min_size=1, max_size=60
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, chunk=st.sampled_from([1, 3, 7, 1000]))
def test_running_equals_brute_force(spark, rows, chunk):
    pdf = pd.DataFrame({"seq": range(len(rows)), "k": [r[0] for r in rows], "v": [r[1] for r in rows]})
    df = spark.createDataFrame(pdf, "seq long, k string, v long")
    specs = [
        Running("s", "sum", F.col("v")),
        Running("n", "count"),
        Running("lo", "min", F.struct("v", "seq")),
        Running("prev_max", "max", F.col("v")),
    ]
    inclusive = running(df, specs[:3], ["seq"], ["k"], chunk_rows=chunk).toPandas().set_index("seq").sort_index()
    exclusive = running(df, specs[3:], ["seq"], ["k"], inclusive=False, chunk_rows=chunk).toPandas().set_index("seq").sort_index()
    g = pdf.groupby("k")["v"]
    assert list(inclusive["s"]) == list(g.cumsum())
    assert list(inclusive["n"]) == list(g.cumcount() + 1)
    expect_lo = []
    best = {}
    for _, r in pdf.iterrows():
        cur = best.get(r.k)
        if cur is None or (r.v, r.seq) < cur:
            best[r.k] = (r.v, r.seq)
        expect_lo.append(best[r.k])
    assert [(x["v"], x["seq"]) for x in inclusive["lo"]] == expect_lo
    prev = g.transform(lambda s: s.cummax().shift(1))
    assert [None if pd.isna(x) else int(x) for x in exclusive["prev_max"]] == [None if pd.isna(x) else int(x) for x in prev]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.integers(0, 10_000_000), min_size=1, max_size=40))
def test_sliding_counts_total_rows_times_size_over_slide(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t long")
    out = sliding_counts(df, [], F.col("t"), 3_600_000, 300_000, "n")
    assert out.agg(F.sum("n")).first()[0] == 12 * len(times)


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_paths_stay_in_the_jvm(spark, sf_small):
    from riverbed.plans import behavior, events, students

    for job in (behavior.hot_items, behavior.session_window, students.rolling_min_by_job, events.late_rows_drop):
        plan = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_hot_items_filters_reach_the_scan(spark, sf_small):
    from riverbed.plans import behavior

    df = behavior.hot_items(spark, sf_small)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id), IsNotNull(behavior), IsNotNull(ts_s)" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,behavior:string,ts_s:bigint>" in plan


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.text("xyz", min_size=0, max_size=3)), min_size=1, max_size=40),
       chunk=st.sampled_from([1, 2, 5, 1000]))
def test_running_concat_equals_brute_force(spark, rows, chunk):
    from riverbed.operators.rolling import running_concat

    pdf = pd.DataFrame({"seq": range(len(rows)), "k": [r[0] for r in rows], "t": [r[1] for r in rows]})
    df = spark.createDataFrame(pdf, "seq long, k string, t string")
    specs = [Running("n", "count"), Running("longest", "max", F.length("t"))]
    out = running_concat(df, ["k"], ["seq"], F.col("t"), " || ", "joined", chunk_rows=chunk, specs=specs).toPandas().set_index("seq").sort_index()
    seen: dict[str, list[str]] = {}
    expect, first = [], []
    for _, r in pdf.iterrows():
        first.append(r.k not in seen)
        seen.setdefault(r.k, []).append(r.t)
        expect.append(" || ".join(seen[r.k]))
    assert list(out["joined"]) == expect
    assert list(out["__first"]) == first
    assert list(out["n"]) == list(pdf.groupby("k").cumcount() + 1)
    assert list(out["longest"]) == list(pdf["t"].str.len().groupby(pdf["k"]).cummax())


def test_running_concat_shuffles_rows_of_small_keys_once(spark):
    from riverbed.operators.rolling import running_concat

    texts = ["a", None, "é", "", "a"]
    df = spark.createDataFrame([(i, i % 2, t) for i, t in enumerate(texts * 2)], "seq long, k long, t string")
    out = running_concat(df, ["k"], ["seq"], F.col("t"), " || ", "joined")
    got = {r.seq: r.joined for r in out.collect()}
    assert got == {i: " || ".join(t for t in (texts * 2)[i % 2 : i + 1 : 2] if t is not None) for i in range(10)}
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1 and "Join" not in final
