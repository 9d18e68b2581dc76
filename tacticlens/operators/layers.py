"""Layer builders: each aggregates on Spark and returns one ``(layer, value)`` row.

The entry list of a layer has one entry per technique (or tactic and
technique pair), a set bounded by the catalog, so collecting it into one
document is safe.  The per-entry device and alert lists grow with the data;
``max_items`` bounds them while scores stay uncapped counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacticlens.functions.layers import (
    ALERTS_LABEL,
    ANALYTICS_GRADIENT,
    ANALYTICS_SORTING,
    ANALYTICS_VERSION,
    DEFAULT_DESCRIPTION,
    DEVICES_LABEL,
    OMIT_NULLS,
    WATCHLIST_GRADIENT,
    WATCHLIST_VERSION,
    empty_metadata,
    entry_with_list,
    layer_document,
    layer_entry,
    metadata_item,
)
from tacticlens.functions.ordering import ordered_list
from tacticlens.operators import aggregates as A

LAYER_NAMES = {
    "basic": "ATT&CK analytics: observed techniques",
    "devices": "ATT&CK analytics: affected devices",
    "score": "ATT&CK analytics: technique scores",
    "sensor_action": "ATT&CK analytics: alerts and sensor actions",
    "alert_count": "ATT&CK analytics: alerts per technique",
    "subtechniques": "ATT&CK analytics: techniques and sub-techniques",
    "watchlist": "ATT&CK watchlist: techniques named by reports",
}
WATCHLIST_DESCRIPTION = "Watchlist reports"


def _document(rows: DataFrame, layer: str, entry: Column, keys: list[Column], name: str | None,
              description: str, version: str = ANALYTICS_VERSION, colors=ANALYTICS_GRADIENT,
              sorting: int | None = ANALYTICS_SORTING, max_of: str | None = None,
              group_by: list[str] | None = None, scale_gradient: bool = False,
              list_json: str | None = None) -> DataFrame:
    """Collect ``entry`` per row, ordered by ``keys``, into one document per group.

    ``max_of`` names the column whose largest value becomes ``maxValue``; it
    is taken in the same aggregation as the entries, so the rows are
    computed once.  The whole document is made there too: a step of its own
    would hold a second copy of all entries.  ``scale_gradient`` makes the
    colour gradient run to that maximum instead of 1.  ``list_json`` names the
    column that fills the value of each entry's metadata item.
    """
    text = F.to_json(entry, OMIT_NULLS) if list_json is None else entry_with_list(entry, list_json)
    entries = ordered_list(text, keys)
    doc = layer_document(entries, name or LAYER_NAMES[layer], description, version, colors, sorting=sorting,
                         max_value=F.max(max_of) if max_of is not None else None, scale_gradient=scale_gradient)
    if group_by:
        return rows.groupBy(*group_by).agg(doc.alias("value"))
    return rows.agg(doc.alias("value")).select(F.lit(layer).alias("layer"), "value")


def basic_layer(enriched: DataFrame, name: str | None = None, description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """Score 1 for each observed (tactic, technique); a null tactic sorts first and has no key."""
    pairs = A.tactic_technique_pairs(enriched)
    entry = layer_entry("technique_id", F.lit(1), tactic="tactic")
    keys = [F.col("tactic").isNotNull(), F.coalesce("tactic", F.lit("")), F.col("technique_id")]
    return _document(pairs, "basic", entry, keys, name, description)


def devices_layer(enriched: DataFrame, name: str | None = None, description: str = DEFAULT_DESCRIPTION,
                  max_items: int | None = None) -> DataFrame:
    """Score 1 per (tactic, technique), annotated with the affected devices."""
    rows = A.devices_by_technique(enriched, max_items=max_items, as_json=True)
    entry = layer_entry("technique_id", F.lit(1), tactic="tactic",
                        metadata=metadata_item(DEVICES_LABEL, F.lit("")))
    keys = [F.col("tactic"), F.col("technique_id")]
    return _document(rows, "devices", entry, keys, name, description, list_json="list_json")


def score_layer(enriched: DataFrame, name: str | None = None, description: str = DEFAULT_DESCRIPTION,
                scale_gradient: bool = False) -> DataFrame:
    """Each technique scored by its enriched rows; ``maxValue`` is the largest score."""
    scores = A.technique_scores(enriched)
    entry = layer_entry("technique_id", F.col("count"), metadata=empty_metadata())
    keys = [F.col("count"), F.col("technique_id")]
    return _document(scores, "score", entry, keys, name, description, max_of="count",
                     scale_gradient=scale_gradient)


def sensor_action_layer(enriched: DataFrame, name: str | None = None, description: str = DEFAULT_DESCRIPTION,
                        max_items: int | None = None, scale_gradient: bool = False) -> DataFrame:
    """Techniques scored by distinct alerts, annotated with alert and sensor action.

    ``maxValue`` still comes from the enriched-row scores.
    """
    rows = A.alert_actions_by_technique(enriched, max_items=max_items, with_row_count=True, as_json=True)
    entry = layer_entry("technique_id", F.col("score"), metadata=metadata_item(ALERTS_LABEL, F.lit("")))
    return _document(rows, "sensor_action", entry, [F.col("technique_id")], name, description,
                     max_of="row_count", scale_gradient=scale_gradient, list_json="list_json")


def alert_count_layer(enriched: DataFrame, name: str | None = None, description: str = DEFAULT_DESCRIPTION,
                      dedupe: bool = False, max_items: int | None = None, scale_gradient: bool = False) -> DataFrame:
    """Techniques scored by enriched rows, annotated with the alert id of every row.

    ``dedupe`` lists and counts each alert once per technique.
    """
    rows = A.alert_ids_by_technique(enriched, dedupe=dedupe, max_items=max_items, with_row_count=True, as_json=True)
    entry = layer_entry("technique_id", F.col("score"), metadata=metadata_item(ALERTS_LABEL, F.lit("")))
    return _document(rows, "alert_count", entry, [F.col("technique_id")], name, description,
                     max_of="row_count", scale_gradient=scale_gradient, list_json="list_json")


def subtechnique_layer(ttps: DataFrame, catalog: DataFrame, name: str | None = None,
                       description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """Techniques and sub-techniques scored by the distinct alerts whose tags name them.

    ``ttps`` are TTP rows of alerts.  A sub-technique's alerts count for its parent too.
    """
    entry = layer_entry("technique_id", F.col("alerts"), metadata=empty_metadata(), show_subtechniques=True)
    return _document(A.alerts_by_named_technique(ttps, catalog), "subtechniques", entry, [F.col("technique_id")], name,
                     description, max_of="alerts")


def watchlist_layer(report_techniques: DataFrame, name: str | None = None,
                    description: str = WATCHLIST_DESCRIPTION) -> DataFrame:
    """Score 1 for each technique id the referenced reports' tags name."""
    entry = layer_entry("technique_id", F.lit(1))
    return _document(report_techniques, "watchlist", entry, [F.col("technique_id")], name, description,
                     version=WATCHLIST_VERSION, colors=WATCHLIST_GRADIENT, sorting=None)


def org_score_layers(enriched: DataFrame, name: str | None = None, description: str = DEFAULT_DESCRIPTION,
                     scale_gradient: bool = False) -> DataFrame:
    """``(org_key, value)``: one score layer per tenant from its own rows."""
    scores = enriched.groupBy("org_key", "technique_id").agg(F.count(F.lit(1)).alias("count"))
    entry = layer_entry("technique_id", F.col("count"), metadata=empty_metadata())
    keys = [F.col("count"), F.col("technique_id")]
    return _document(scores, "score", entry, keys, name, description, max_of="count", group_by=["org_key"],
                     scale_gradient=scale_gradient)


ANALYTICS_LAYERS = ("basic", "devices", "score", "sensor_action", "alert_count")


def analytics_layers(enriched: DataFrame, name: str | None = None, description: str = DEFAULT_DESCRIPTION,
                     max_items: int | None = None) -> DataFrame:
    """The five analytics layers as five ``(layer, value)`` rows."""
    names = {layer: (f"{name}: {layer}" if name else None) for layer in ANALYTICS_LAYERS}
    return (basic_layer(enriched, names["basic"], description)
            .unionByName(devices_layer(enriched, names["devices"], description, max_items))
            .unionByName(score_layer(enriched, names["score"], description))
            .unionByName(sensor_action_layer(enriched, names["sensor_action"], description, max_items))
            .unionByName(alert_count_layer(enriched, names["alert_count"], description, max_items=max_items)))
