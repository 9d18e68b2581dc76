"""Jobs over a folder of corpus tables: each reads whole tables and returns one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacticlens.llm.byte_bpe import encode_documents
from tacticlens.llm.host_reputation import judge_pages, readable
from tacticlens.llm.mixing import mix_to_weights
from tacticlens.llm.near_dedup import near_duplicates
from tacticlens.llm.packing import pack_documents
from tacticlens.llm.pseudonyms import pseudonymize
from tacticlens.llm.quality_model import fit_quality_model
from tacticlens.llm.repetition import quality_verdicts
from tacticlens.llm.resharding import rebalanced_documents
from tacticlens.llm.vector_dedup import near_duplicate_vectors

#: Languages' weights in the training mix; the sources of a language weigh the same.
MIX_WEIGHTS = {"src/en": 4, "src/de": 2, "src/fr": 2, "src/es": 1}
#: Hosts, with the start of a path, whose pages are always taken or never.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Made up for examples and tests; runs over real personal data pass their own secret.
EXAMPLE_KEY = "example-pseudonym-key"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say nearly the same, by runs of two words, and which one to keep of each group."""
    return near_duplicates(_table(spark, folder, "documents"), words=2)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of up to 1024 tokens."""
    return (pack_documents(_table(spark, folder, "documents"))
            .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def resharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, reached with few moves; no shard depends on a further one."""
    return (rebalanced_documents(_table(spark, folder, "documents"))
            .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are long enough and do not repeat themselves."""
    return quality_verdicts(_table(spark, folder, "documents"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of copies each gets in the training mix.

    The tree's top level is the domain: a source's name without its number.
    """
    levels = {"domain": F.regexp_extract("source", r"^\D*", 0), "lang": F.col("lang"), "source": F.col("source")}
    return mix_to_weights(docs, levels, MIX_WEIGHTS)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix that meets the languages' target weights."""
    return mixed(_table(spark, folder, "documents")).select("doc_id", "lang", "source", "copies")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All texts with personal numbers, dates and addresses replaced by keyed pseudonyms."""
    return pseudonymize(_table(spark, folder, "documents"), EXAMPLE_KEY).select("doc_id", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a fifth of the ids is never learned from, to measure accuracy."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    # Labels grow with the corpus, so they are never broadcast, however few there are.
    model = fit_quality_model(docs.join(labels.where(~held_out).hint("shuffle_hash"), "doc_id"))
    return model.scores(docs).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by rules, and by how readable its host's pages are where no rule fits."""
    pages = _table(spark, folder, "pages")
    return judge_pages(pages, pages.select("page_id", readable("html").alias("good")), URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings are nearly the same, and which one to keep of each group."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's token ids, and of the text that these ids spell."""
    encoded = encode_documents(_table(spark, folder, "documents"), decoded=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
