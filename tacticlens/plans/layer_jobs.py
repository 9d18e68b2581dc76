"""Layer documents and the two report runs (analytics and watchlist)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacticlens.functions.layers import DEFAULT_DESCRIPTION
from tacticlens.operators import joins as J
from tacticlens.operators import layers as L
from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.operators.filters import filter_alert_type, project_layer_columns, sort_columns
from tacticlens.operators.runs import analytics_outputs_of, watchlist_outputs
from tacticlens.operators.unnest import explode_ttps, flatten_indicators
from tacticlens.operators.watchlist import report_tag_techniques
from tacticlens.plans.common import DEFAULT_AS_OF, DEFAULT_PROJECT, current_alerts, current_reports, \
    enriched_alerts, work_folder
from tacticlens.sources import csv as CSV
from tacticlens.sources.layers import read_layers, run_name, write_layer, write_layers
from tacticlens.sources.reports import invalid_report_docs
from tacticlens.tables import read_report_docs, read_techniques


def basic_layer(spark: SparkSession, folder: str, name: str | None = None,
                description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """Score-1 layer of every observed tactic and technique pair."""
    return L.basic_layer(enriched_alerts(spark, folder), name, description)


def devices_layer(spark: SparkSession, folder: str, name: str | None = None,
                  description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """Score-1 layer annotated with affected devices."""
    return L.devices_layer(enriched_alerts(spark, folder), name, description)


def score_layer(spark: SparkSession, folder: str, name: str | None = None,
                description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """Layer scoring techniques by enriched rows."""
    return L.score_layer(enriched_alerts(spark, folder), name, description)


def sensor_action_layer(spark: SparkSession, folder: str, name: str | None = None,
                        description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """Layer scoring techniques by distinct alerts, with alert and action labels."""
    return L.sensor_action_layer(enriched_alerts(spark, folder), name, description)


def alert_count_layer(spark: SparkSession, folder: str, name: str | None = None,
                      description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """Layer scoring techniques by enriched rows, with every row's alert id."""
    return L.alert_count_layer(enriched_alerts(spark, folder), name, description)


def deduped_alert_count_layer(spark: SparkSession, folder: str, name: str | None = None,
                              description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """The alert-count layer listing and counting each alert once per technique."""
    return L.alert_count_layer(enriched_alerts(spark, folder), name, description, dedupe=True)


def subtechnique_layer(spark: SparkSession, folder: str, name: str | None = None,
                       description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """Layer scoring techniques and sub-techniques by the analytics alerts that name them."""
    alerts = filter_alert_type(current_alerts(spark, folder))
    return L.subtechnique_layer(explode_ttps(flatten_indicators(alerts)), read_techniques(spark, folder), name, description)


def watchlist_layer(spark: SparkSession, folder: str, name: str | None = None,
                    description: str = L.WATCHLIST_DESCRIPTION) -> DataFrame:
    """Score-1 layer of technique ids named by the referenced reports' tags."""
    return L.watchlist_layer(report_tag_techniques(current_alerts(spark, folder), current_reports(spark, folder)), name, description)


def org_score_layers(spark: SparkSession, folder: str, name: str | None = None,
                     description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """One score layer per tenant."""
    return L.org_score_layers(enriched_alerts(spark, folder), name, description)


def write_analytics_layers(layers: DataFrame, path: str, project: str, run_ts) -> None:
    """Write the five layers one after another, so that only one long document is in memory at a time."""
    for layer in L.ANALYTICS_LAYERS:
        write_layer(layers.where(F.col("layer") == layer), path, project, run_ts, layer)


def run_analytics(spark: SparkSession, enriched: DataFrame, out: str, project: str, run_ts,
                  csv: bool = False, name: str | None = None, description: str = DEFAULT_DESCRIPTION,
                  max_items: int | None = None) -> DataFrame:
    """Write every output of an analytics run from one enriched set.

    The enriched rows are materialised once with ``checkpoint()`` (in the
    shared checkpoint folder), which cuts the lineage: the CSV, the four
    count series and the five layers all read that copy, and a lost
    executor never forces a re-read of the raw alerts.  Returns the five
    ``(layer, value)`` rows as read back from the written files.
    """
    if csv:
        rows = enriched.checkpoint()
        CSV.write_enriched_csv(rows, f"{out}/enriched_csv")
    else:
        rows = project_layer_columns(enriched).checkpoint()
    outputs = analytics_outputs_of(rows, name, description, max_items)
    run = run_name(run_ts)
    for key in ("count_by_severity", "count_by_tactic", "count_by_technique", "tactic_radar_series"):
        outputs[key].coalesce(1).write.mode("overwrite").json(f"{out}/series/project={project}/run={run}/{key}")
    layers_path = f"{out}/layers"
    write_analytics_layers(outputs["layers"], layers_path, project, run_ts)
    files = read_layers(spark, layers_path)
    return files.where((F.col("project") == project) & (F.col("run") == run)).select("layer", "value")


def analytics_report(spark: SparkSession, folder: str, project: str = DEFAULT_PROJECT, run_ts=DEFAULT_AS_OF,
                     alert_type: str = "CB_ANALYTICS", csv: bool = False, out: str | None = None,
                     name: str | None = None, description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """The analytics run: enriched set, count series and five layer documents."""
    out = out or work_folder(spark, "analytics")
    enriched = enrich_alerts(current_alerts(spark, folder), read_techniques(spark, folder), alert_type)
    return run_analytics(spark, enriched, out, project, run_ts, csv, name, description)


def write_layer_documents(spark: SparkSession, folder: str, project: str = DEFAULT_PROJECT,
                          run_ts=DEFAULT_AS_OF) -> DataFrame:
    """Save the five analytics layers as files and read them back with project and run.

    The five layers read different columns, so left alone each would scan
    and shuffle the alerts again; the layer columns of the enriched rows are
    materialised once with ``checkpoint()`` and all five read that copy.
    """
    out = work_folder(spark, "layers")
    rows = project_layer_columns(enriched_alerts(spark, folder)).checkpoint()
    write_analytics_layers(L.analytics_layers(rows), out, project, run_ts)
    return read_layers(spark, out)


def watchlist_report(spark: SparkSession, folder: str, out: str | None = None, project: str = DEFAULT_PROJECT,
                     run_ts=DEFAULT_AS_OF, name: str | None = None, description: str = L.WATCHLIST_DESCRIPTION) -> DataFrame:
    """The watchlist run: alerts joined to their reports, unresolved ids, layer, CSV.

    Outputs under ``out``: the join, its CSV (columns in name order), unresolved
    report ids, invalid answers, and the watchlist layer as a document under
    project and run.  Alerts are read once for the join; the layer and the
    unresolved ids need only the distinct report ids.  Returns the join.
    """
    out = out or work_folder(spark, "watchlist")
    alerts = current_alerts(spark, folder).where(F.col("report_id").isNotNull()).checkpoint()
    reports = current_reports(spark, folder).checkpoint()
    outputs = watchlist_outputs(alerts, reports, name, description)
    outputs["joined"].write.mode("overwrite").parquet(f"{out}/joined")
    joined = spark.read.parquet(f"{out}/joined")
    CSV.write_watchlist_csv(joined, f"{out}/watchlist_csv")
    outputs["unresolved_reports"].write.mode("overwrite").parquet(f"{out}/unresolved_reports")
    invalid_report_docs(read_report_docs(spark, folder)).write.mode("overwrite").parquet(f"{out}/invalid_report_docs")
    write_layers(outputs["watchlist_layer"], f"{out}/layers", project, run_ts)
    return joined


def write_enriched_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the enriched rows as CSV and read the files back."""
    out = work_folder(spark, "enriched_csv")
    enriched = enriched_alerts(spark, folder)
    CSV.write_enriched_csv(enriched, out)
    return CSV.read_csv(spark, out, enriched.schema)


def write_watchlist_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the watchlist join as CSV (name-ordered columns, lists as JSON) and read it back."""
    out = work_folder(spark, "watchlist_csv")
    joined = sort_columns(J.join_reports(current_alerts(spark, folder), current_reports(spark, folder)))
    CSV.write_watchlist_csv(joined, out)
    return CSV.read_csv(spark, out, CSV.text_schema(joined))
