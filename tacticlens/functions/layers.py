"""ATT&CK Navigator layer entries and documents as Spark columns.

A layer is one JSON document.  Entries are built as structs per row and
rendered with ``to_json``, which keeps struct field order and omits null fields
(so an entry without a tactic has no ``tactic`` key and a layer without a
maximum has no ``maxValue``).  The document joins their texts in a stated
order: rendering it as one value would take several times its size in memory.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Navigator document constants (domain, format versions, platform filter,
# gradient and legend colours, tactic row background).
DOMAIN = "enterprise-attack"
ANALYTICS_VERSION = "4.2"
WATCHLIST_VERSION = "4.1"
PLATFORMS = ["windows", "linux", "macOS"]
ANALYTICS_SORTING = 3
ANALYTICS_GRADIENT = ["#ffffff", "#78BE20"]
WATCHLIST_GRADIENT = ["#ffffff", "#7F35B2"]
LEGEND_ITEMS = [("#ffffff", "No alerts or events"), ("#0091da", "TTP identified")]
TACTIC_ROW_BACKGROUND = "#1d428a"

# Entry metadata labels.
DEVICES_LABEL = "Device(s)"
ALERTS_LABEL = "Alert ID"

DEFAULT_DESCRIPTION = "Endpoint alert analytics"

OMIT_NULLS = {"ignoreNullFields": "true"}
METADATA_ITEMS = "array<struct<name:string,value:string>>"
LEGEND_TYPE = "array<struct<color:string,label:string>>"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def metadata_item(name: str, value) -> Column:
    """A one-item entry metadata list ``[{name, value}]``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.array(F.struct(F.lit(name).alias("name"), value.alias("value")))


def json_inside(text) -> Column:
    """A text as it stands between the quotes of a JSON string."""
    quoted = F.to_json(F.array(as_col(text)))
    return F.substr(quoted, F.lit(3), F.length(quoted) - 4)


def entry_with_list(entry: Column, list_json) -> Column:
    """The JSON text of an entry whose metadata item has an empty value, with ``list_json`` put in that value.

    A long list is thus copied into its entry as it is, not rendered again.
    """
    text, value = F.to_json(entry, OMIT_NULLS), '"value":"'
    return F.concat(F.substring_index(text, value, 1), F.lit(value), as_col(list_json), F.substring_index(text, value, -1))


def empty_metadata() -> Column:
    return F.array().cast(METADATA_ITEMS)


def layer_entry(technique_id, score, tactic=None, metadata=None, enabled: bool = True,
                show_subtechniques: bool = False) -> Column:
    """One layer entry; keys in Navigator order, ``tactic`` only if given."""
    fields = [as_col(technique_id).alias("techniqueID")]
    if tactic is not None:
        fields.append(as_col(tactic).alias("tactic"))
    fields += [
        as_col(score).alias("score"),
        F.lit("").alias("color"),
        F.lit("").alias("comment"),
        F.lit(enabled).alias("enabled"),
        (F.lit("") if metadata is None else as_col(metadata)).alias("metadata"),
        F.lit(show_subtechniques).alias("showSubtechniques"),
    ]
    return F.struct(*fields)


def layer_document(entries: Column, name: str, description: str, version: str,
                   gradient_colors: list[str], sorting: int | None = None,
                   max_value: Column | None = None, scale_gradient: bool = False) -> Column:
    """The layer JSON text for an array of entries, each given as JSON text.

    A non-null ``max_value`` adds the two legend items and a last
    ``maxValue`` key; the gradient's own maximum stays 1 unless
    ``scale_gradient`` sets it to ``max_value`` too.
    """
    fields = [
        F.lit(name).alias("name"),
        F.lit(description).alias("description"),
        F.lit(DOMAIN).alias("domain"),
        F.lit(version).alias("version"),
        F.struct(F.array(*[F.lit(p) for p in PLATFORMS]).alias("platforms")).alias("filters"),
    ]
    if sorting is not None:
        fields.append(F.lit(sorting).alias("sorting"))
    gradient_max = F.lit(1)
    if scale_gradient and max_value is not None:
        gradient_max = F.coalesce(max_value.cast("bigint"), F.lit(1).cast("bigint"))
    legend = F.array(*[F.struct(F.lit(c).alias("color"), F.lit(label).alias("label"))
                       for c, label in LEGEND_ITEMS])
    if max_value is None:
        legend_col = F.array().cast(LEGEND_TYPE)
    else:
        legend_col = F.when(max_value.isNotNull(), legend).otherwise(F.array().cast(LEGEND_TYPE))
    rest = [
        F.struct(
            F.array(*[F.lit(c) for c in gradient_colors]).alias("colors"),
            F.lit(0).alias("minValue"),
            gradient_max.alias("maxValue"),
        ).alias("gradient"),
        legend_col.alias("legendItems"),
        F.array().cast("array<string>").alias("metadata"),
        F.lit(True).alias("showTacticRowBackground"),
        F.lit(TACTIC_ROW_BACKGROUND).alias("tacticRowBackground"),
    ]
    if max_value is not None:
        rest.append(max_value.alias("maxValue"))
    before, after = (F.to_json(F.struct(*part), OMIT_NULLS) for part in (fields, rest))
    head = F.concat(F.substr(before, F.lit(1), F.length(before) - 1), F.lit(',"techniques":['))
    tail = F.concat(F.lit("],"), F.substr(after, F.lit(2)))
    # Head and tail are joined to the outer entries, so that the whole text is put together only once.
    joined = F.concat_ws(",", F.concat(head, F.get(entries, F.lit(0))), F.slice(entries, F.lit(2), F.size(entries) - 2),
                         F.concat(F.element_at(entries, -1), tail))
    return F.when(F.size(entries) > 1, joined).otherwise(F.concat(head, F.coalesce(F.get(entries, F.lit(0)), F.lit("")), tail))
