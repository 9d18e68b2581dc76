"""From raw documents to packed training sequences, one stage after the other.

Each stage reads what its predecessor kept and returns the columns of the
documents table; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacticlens.llm.id_bitmaps import with_possible
from tacticlens.llm.jobs import EXAMPLE_KEY, mixed
from tacticlens.llm.near_dedup import near_duplicates
from tacticlens.llm.packing import pack_documents
from tacticlens.llm.pseudonyms import pseudonymize
from tacticlens.llm.repetition import quality_verdicts
from tacticlens.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    names = {c: f"doc_{i}" for i, c in enumerate(docs.columns)}  # apart from the verdicts' own columns
    judged = quality_verdicts(docs.withColumnsRenamed(names), tuple(names.values()), text=names["text"])
    return judged.where("kept").select(*(F.col(n).alias(c) for c, n in names.items()))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; rows that share an id are one document.

    Only documents whose id may be dropped or repeated are shuffled.
    """
    found = staged(near_duplicates(docs).where("doc_id is not null").select("doc_id", "kept"), "duplicates")
    dropped = found.where("not kept").select("doc_id")
    repeated = staged(found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    marked = with_possible(docs, dropped.unionByName(repeated), "doc_id", "_possible")
    kept = marked.where("_possible").join(dropped, "doc_id", "left_anti")
    single = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return (marked.where("not _possible").unionByName(kept.join(repeated, "doc_id", "left_anti")).unionByName(single)
            .select(docs.columns))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """The same documents with pseudonyms in place of personal data."""
    return pseudonymize(docs, key)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights ask for; each copy is a row."""
    return (mixed(docs).withColumn("copies", F.explode(F.expr("array_repeat(0, copies)")))
            .select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of several sizes."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """Take the documents table in ``folder`` through all stages.

    ``key`` makes the pseudonyms.  Pass a secret one: whoever knows the key can
    link pseudonyms to the data behind them.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        options = {"key": key} if stage is hide_personal_data else {}
        docs = staged(stage(spark, docs, folder, **options), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
