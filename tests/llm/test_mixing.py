from pyspark.sql import functions as F

from tacticlens.llm.mixing import leaf_budgets, mix_to_weights
from tests.llm.samples import odd_documents

NAMES = ["domain", "lang", "source"]


def levels():
    return {name: F.col(name) for name in NAMES}


def test_siblings_make_up_shortages_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "3", 1000), ("b", "x", "4", 1000)],
                                   "domain string, lang string, source string, held long")
    found = {r["source"]: r.budget for r in leaf_budgets(leaves, NAMES, {"b": 3, "a/y": 1}, 800, 2).collect()}
    # a: 200 of 800, split 100 to 100; source 1 can give 20, so source 2 gives 80.
    assert found == {"1": 20, "2": 80, "3": 100, "4": 600}
    found = {r["source"]: r.budget for r in leaf_budgets(leaves, NAMES, {"a/y": 0}, 5000, 1).collect()}
    assert found == {"1": 10, "2": 1000, "3": 0, "4": 1000}


def test_mix_meets_weights(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', 5 + id % 7)").alias("text"), F.lit("d").alias("domain"),
                                    F.when(F.col("id") % 9 == 0, "fr").otherwise("en").alias("lang"), F.lit("s").alias("source"))
    mix = mix_to_weights(docs, levels(), {}).withColumn("words", F.col("copies") * (5 + F.col("doc_id") % 7))
    found = {r.lang: (r.words, r.least, r.most) for r in mix.groupBy("lang").agg(
        F.sum("words").alias("words"), F.min("copies").alias("least"), F.max("copies").alias("most")).collect()}
    total = sum(5 + i % 7 for i in range(9000))
    held = sum(5 + i % 7 for i in range(0, 9000, 9))
    assert found["fr"] == (4 * held, 4, 4)  # all it may give
    assert abs(found["en"][0] - (total - 4 * held)) <= 11 and found["en"][1:] == (0, 1)
    assert mix.exceptAll(mix_to_weights(docs, levels(), {}).withColumn("words", F.col("copies") * (5 + F.col("doc_id") % 7))).count() == 0


def test_odd_rows(spark):
    pair = {"lang": F.col("lang"), "source": F.col("source")}
    docs = odd_documents(spark)
    found = mix_to_weights(docs, pair, {"en": 2})
    assert found.count() == docs.count() and sorted(found.columns) == sorted(docs.columns)
    assert mix_to_weights(odd_documents(spark, empty=True), pair, {}).count() == 0
