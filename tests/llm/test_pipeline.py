import corpus_pipeline
from tests.llm.samples import odd_documents


def test_stages_keep_columns_and_survive_odd_rows(spark, scratch):
    for empty in (False, True):
        docs = odd_documents(spark, empty)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, scratch)
            assert out.columns == docs.columns
            out.write.parquet(path := f"{scratch}/{name}-{empty}")
            docs = spark.read.parquet(path)
            assert docs.count() <= 17 * 4
        assert corpus_pipeline.pack(spark, docs, scratch).count() >= (not empty)


def test_one_row_stays_of_repeated_ones(spark, scratch):
    docs = odd_documents(spark)
    kept = sorted(r.doc_id or 0 for r in corpus_pipeline.keep_distinct(spark, docs, scratch).collect())
    assert kept == [0, 1, 5, 6, 7, 8, 9, 10, 11, 12, 13]
    twice = docs.where("doc_id = 14")
    assert twice.count() == 2 and corpus_pipeline.keep_distinct(spark, twice, scratch).count() == 1


def test_the_key_makes_the_pseudonyms(spark, scratch):
    text = "card 4111111111111111 " + " ".join(f"word{i}" for i in range(40))  # made-up number
    spark.createDataFrame([(1, text, "en", "src1", len(text))], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    first, again, other = (sorted(bytes(r.ids) for r in corpus_pipeline.run(spark, scratch, key).collect()) for key in ("a", "a", "b"))
    assert first == again != other


def test_documents_without_duplicates_are_not_shuffled(spark, scratch):
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    ids = [7, 3, 90, 12, 55, 1, 48, 20]
    docs = spark.createDataFrame([(i, text(i)) for i in ids] + [(100, text(7))], "doc_id long, text string").coalesce(1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = [r.doc_id for r in corpus_pipeline.keep_distinct(spark, docs, scratch).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert kept == ids  # a shuffle would have put them in another order
