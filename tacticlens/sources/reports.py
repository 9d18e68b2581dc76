"""Report lookups: raw HTTP answers parsed into one current report per id.

Each body is parsed once with ``try_parse_json`` into a VARIANT, inside the
JVM.  That tells apart text that is not JSON (including truncated answers),
JSON that is not an object, and objects without a text ``id``, and then
reads the report fields by path.  HTTP status is not consulted: a 404 error
object simply has no ``id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacticlens.functions.extract import STRICT_JSON, one_json_value
from tacticlens.schemas import REPORT_COLUMNS, REPORT_FIELDS

REPORT_KEYS = """id variant, title variant, description variant, severity variant, timestamp variant, link variant,
    visibility variant, tags variant, meta struct<feed: variant, category: variant>"""

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
NO_ID = "no_id"


def _doc() -> Column:
    """The body as a VARIANT; null unless it is exactly one JSON value.

    A VARIANT can't hold a key twice.  Of an object that repeats keys, the
    report's own keys are kept, each with its last value.
    """
    body = F.col("body")
    repeated = F.try_parse_json(F.to_json(F.from_json(body, REPORT_KEYS, STRICT_JSON)))
    return F.when(one_json_value(body), F.coalesce(F.try_parse_json(body), repeated))


def classify_report_docs(report_docs: DataFrame) -> DataFrame:
    """Adds ``_doc`` (the parsed answer), ``report_id`` and ``reason``.

    ``reason`` is null for a valid report.  A JSON value is an object when
    its first non-blank character is ``{``.
    """
    doc = F.col("_doc")
    id_kind = F.expr("schema_of_variant(variant_get(_doc, '$.id'))")
    is_object = F.col("body").rlike(r"^[ \t\r\n]*\{")
    reason = (F.when(doc.isNull(), F.lit(NOT_JSON))
              .when(~is_object, F.lit(NOT_OBJECT))
              .when(F.coalesce(id_kind, F.lit("")) != F.lit("STRING"), F.lit(NO_ID)))
    return (report_docs.withColumn("_doc", _doc())
            .withColumn("reason", reason)
            .withColumn("report_id", F.when(F.col("reason").isNull(),
                                            F.expr("variant_get(_doc, '$.id', 'string')"))))


def _report_fields() -> list[Column]:
    return [F.expr(f"try_variant_get(_doc, '{path}', '{dtype}')").alias(name)
            for name, path, dtype in REPORT_FIELDS]


def flatten_report_fields(report_docs: DataFrame) -> DataFrame:
    """Every valid answer as flat ``report_`` columns, repeats and old lookups kept."""
    valid = classify_report_docs(report_docs).where(F.col("reason").isNull())
    return valid.select("requested_id", "report_id", *_report_fields(), "fetched_at")


def report_answers(report_docs: DataFrame) -> DataFrame:
    """Every valid answer as in ``flatten_report_fields``, with its body."""
    valid = classify_report_docs(report_docs).where(F.col("reason").isNull())
    return valid.select("report_id", *_report_fields(), "fetched_at", "body")


def parse_report_docs(report_docs: DataFrame) -> DataFrame:
    """One current report per body id: the valid answer fetched last.

    Ties on ``fetched_at`` go to the greater body text.  The choice is a
    grouped ``max_by``, whose partial step runs before the shuffle, so a
    report looked up in every run does not gather its lookups in one task.
    """
    valid = classify_report_docs(report_docs).where(F.col("reason").isNull())
    fields = [c for c in REPORT_COLUMNS if c != "report_id"]
    row = F.struct(*_report_fields(), F.col("fetched_at"))
    order = F.struct(F.col("fetched_at"), F.col("body"))
    current = valid.groupBy("report_id").agg(F.max_by(row, order).alias("_report"))
    return current.select("report_id", *[F.col(f"_report.{c}").alias(c) for c in fields])


def invalid_report_docs(report_docs: DataFrame) -> DataFrame:
    """Distinct answers that are not usable reports, with the reason."""
    bad = classify_report_docs(report_docs).where(F.col("reason").isNotNull())
    return (bad.select("requested_id", "fetched_at", "http_status", "reason")
            .dropDuplicates(["requested_id", "fetched_at"]))
