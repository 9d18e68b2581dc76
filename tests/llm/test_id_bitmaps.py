from pyspark.sql import functions as F

from tacticlens.llm.id_bitmaps import with_possible


def test_no_listed_id_is_missed_and_few_others_are_marked(spark):
    rows = spark.range(-20_000, 20_000).select(F.col("id").alias("doc_id")).unionByName(spark.sql("select cast(null as long) as doc_id"))
    ids = rows.where("doc_id % 10 = 0 or doc_id is null")
    marked = with_possible(rows, ids, "doc_id", "possible")
    assert marked.columns == ["doc_id", "possible"] and marked.count() == 40_001
    found = {r.doc_id for r in marked.where("possible").collect()}
    assert None not in found and found >= set(range(-20_000, 20_000, 10))
    assert len(found) < 4000 + 36_000 / 10


def test_without_ids_nothing_is_marked(spark):
    rows = spark.range(5).select(F.col("id").alias("doc_id"))
    assert with_possible(rows, rows.limit(0), "doc_id", "possible").where("not possible").count() == 5
