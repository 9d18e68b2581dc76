import random

from pyspark.sql import functions as F

from tacticlens.llm.quality_model import fit_quality_model
from tests.llm.samples import odd_documents


def test_held_out_accuracy(spark):
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(5))
    rows = [(i, " ".join(word("aeilnrst" if i % 4 else "bkqxzjw$") if rng.random() < 0.3 else word("abcdefghij") for _ in range(60)),
             int(i % 4 > 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_quality_model(docs.where("doc_id < 900"), fit_rows=600)
    held_out = model.scores(docs.where("doc_id >= 900")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in held_out) >= 0.95 * len(held_out)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    for labelled in (docs.withColumn("label", F.col("doc_id") % 2), docs.withColumn("label", F.lit(1)),
                     odd_documents(spark, empty=True).withColumn("label", F.lit(1))):
        found = fit_quality_model(labelled).scores(docs).collect()
        assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
