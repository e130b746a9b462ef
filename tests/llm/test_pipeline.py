"""The whole pipeline on the small table: order of the stages, columns, and what each may drop."""

from corpus_pipeline import STAGES, drop_frequent_lines, keep_one_of_each_group


def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    docs = source = spark.read.parquet(f"{sf_small}/documents.parquet")
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    left = [docs.count()]
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == source.columns
        docs = kept.checkpoint()
        assert docs.where("n_chars <> length(text)").count() == 0
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[1] < left[0] and left[3] < left[2]
    clean = labels.where("quality = 1 and toxic = 0")
    assert docs.join(clean, "doc_id").count() > 0.8 * source.join(clean, "doc_id").dropDuplicates(["text"]).count()
    packed = STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_a_text_with_many_copies_stays_once(spark):
    rows = [(i, "one clean text\nof two lines") for i in range(20, 35)] + [(i, f"own line {i}\nOf two lines ") for i in range(40, 43)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted(map(tuple, drop_frequent_lines(spark, docs, "").collect()))
    assert kept == [rows[0], *((i, f"own line {i}") for i in range(40, 43))]


def test_repeated_rows_and_texts_without_id_stay_once(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(20)) for name in "abc")
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (3, three), (3, "another text under the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((tuple(r) for r in keep_one_of_each_group(spark, docs, "").collect()), key=repr)
    assert kept == sorted({rows[0], rows[3], rows[5], rows[6]}, key=repr)


def test_other_columns_pass_through_every_stage(spark, scratch):
    spark.createDataFrame([(100, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    passage = " ".join(f"shared{k}" for k in range(60))
    texts = [None, "", *(" ".join(f"{w}{k}" for k in range(30)) for w in ("one", "two", "three")), f"first {passage}", f"second text {passage}"]
    names = ["doc_id", "text", "near_row", "near_text", "n_removed", "row", "key", "copy", "column_2", "bad", "kept"]
    rows = [(i, t, *range(10 * i, 10 * i + 9)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(f"{n} {'string' if n == 'text' else 'long'}" for n in names))
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == names, name
        assert all(tuple(r)[2:] == rows[r.doc_id][2:] for r in docs.collect()), name
        assert {2, 3, 4, 5} <= {r.doc_id for r in docs.collect()}, name
    assert STAGES[-1][1](spark, docs, scratch).count() == docs.count()
    for name, stage in STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0, name
