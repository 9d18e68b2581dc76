"""Scalar Column functions over tags, ids and labels.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text between the first "MITRE_" and the next "_" after it.  A character
# class instead of a lazy ".*?" also crosses line breaks inside a tag.
TTP_TECHNIQUE_PATTERN = r"MITRE_([^_]*)_"

# The same match, with the three digits of a sub-technique that may follow it.
TTP_SUBTECHNIQUE_PATTERN = r"MITRE_[^_]*_(?:([0-9]{3})_)?"

# The first "t" or "T" followed by four ASCII digits, anywhere in a tag.
TAG_TECHNIQUE_PATTERN = r"([tT][0-9]{4})"
TAG_TECHNIQUE_PATTERN_STRICT = r"\b([tT][0-9]{4})\b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def technique_from_ttp(tag) -> Column:
    """Technique id written inside an indicator TTP tag, else null.

    Case-sensitive and unanchored: ``MITRE_T1059_CMD`` gives ``T1059``,
    ``MITRE_T1059_001_PS`` rolls up to ``T1059`` and ``MITRE_T1059.001_PS``
    gives the sub-technique ``T1059.001``.  A tag with no closing ``_`` or an
    empty capture (``MITRE__X``) gives null.
    """
    extracted = F.regexp_extract(_col(tag), TTP_TECHNIQUE_PATTERN, 1)
    return F.nullif(extracted, F.lit(""))


def techniques_named_by_ttp(tag) -> Column:
    """The technique a TTP tag names and, if that is a sub-technique, its parent.

    Both ``MITRE_T1059_001_PS`` and ``MITRE_T1059.001_PS`` give ``T1059.001`` and
    ``T1059``.  A tag that names nothing gives a list with a null.
    """
    technique = technique_from_ttp(tag)
    number = F.regexp_extract(_col(tag), TTP_SUBTECHNIQUE_PATTERN, 1)
    named = F.when((number != "") & ~technique.contains("."), F.concat(technique, F.lit("."), number)).otherwise(technique)
    return F.array_distinct(F.array(named, F.substring_index(named, ".", 1)))


def technique_from_tag(tag, strict: bool = False) -> Column:
    """Technique id a report tag names, upper-cased, else null.

    Without word boundaries ``port8080`` names ``T8080`` and ``t12345``
    names ``T1234``; ``strict=True`` requires the id to stand alone.
    """
    pattern = TAG_TECHNIQUE_PATTERN_STRICT if strict else TAG_TECHNIQUE_PATTERN
    extracted = F.nullif(F.regexp_extract(_col(tag), pattern, 1), F.lit(""))
    return normalize_technique_id(extracted)


def normalize_technique_id(technique_id) -> Column:
    return F.upper(_col(technique_id))


def alert_action_label(alert_id="id", action="sensor_action") -> Column:
    """``a1 (DENY)``, or the bare id when the action is null."""
    alert_id, action = _col(alert_id), _col(action)
    return F.concat(alert_id, F.coalesce(F.concat(F.lit(" ("), action, F.lit(")")), F.lit("")))


def join_list(values, sep: str) -> Column:
    """Join a list of strings; an empty list gives an empty string."""
    return F.coalesce(F.array_join(_col(values), sep), F.lit(""))


#: JSON as the standard has it.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_json_value(text) -> Column:
    """Whether a text is exactly one JSON value; keys may repeat.

    The parser stops after the first value, so whatever follows it only shows
    once the text stands inside a list and inside an object.
    """
    text = _col(text)
    inside_list = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    inside_object = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), "d string", STRICT_JSON)
    return F.coalesce((F.size(inside_list) == 1) & (inside_object["d"].isNotNull() | text.rlike(r"^\s*null\s*$")), F.lit(False))
