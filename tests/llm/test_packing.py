"""Packing: every piece placed once, nothing overlaps, several lengths waste less than one."""

import numpy as np
from pyspark.sql import functions as F

from riverbed.llm.packing import best_fit, pack


def test_best_fit_places_all_without_overlap():
    rng = np.random.default_rng(1)
    lengths = np.minimum(1 + rng.lognormal(6.5, 1.2, 4000).astype(np.int64), 8192)
    bins, starts, final = best_fit(lengths)
    order = np.lexsort((starts, bins))
    same = bins[order][1:] == bins[order][:-1]
    assert (starts[order][1:][same] == (starts + lengths)[order][:-1][same]).all()
    assert (starts + lengths <= final).all() and set(final) <= {1024, 2048, 4096, 8192}
    sizes = dict(zip(bins.tolist(), final.tolist()))
    single = best_fit(lengths, (8192,))
    assert lengths.sum() / sum(sizes.values()) > 0.97
    assert sum(c * (1 + c / 65536) for c in sizes.values()) < len(set(single[0].tolist())) * 8192 * (1 + 8192 / 65536)


def test_pieces_cover_each_document(spark):
    docs = [(1, "a" * 20000), (2, None), (3, ""), (3, "é" * 600), (None, "tail"), (4, "b" * 8191), (5, "c" * 8192)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, shard int")
    rows = pack(frame, shard_pieces=4).collect()
    total = {}
    for r in rows:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.piece_length
        assert r.sequence_start + r.piece_length <= r.sequence_length
    assert total == {1: 20001, 2: 1, 3: 1 + 1201, None: 5, 4: 8192, 5: 8193}
    assert sorted(r.piece_start for r in rows if r.doc_id == 1) == [0, 8192, 16384]
    assert pack(frame.where("doc_id > 9")).count() == 0


def test_rows_without_an_id_are_spread(spark):
    frame = spark.range(4000).selectExpr("cast(null as long) doc_id", "'same' text", "3 n_tokens")
    rows = pack(frame, shard_pieces=100, length=F.col("n_tokens")).collect()
    assert len(rows) == 4000 and {r.piece_length for r in rows} == {4}
    shards = [r.sequence >> 32 for r in rows]
    assert len(set(shards)) == 40 and max(map(shards.count, set(shards))) < 200
