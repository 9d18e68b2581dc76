"""One complete run for a project: everything that its layers, charts and exports need, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacticlens.functions.layers import DEFAULT_DESCRIPTION
from tacticlens.operators import layers as L
from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.operators.filters import ALL_TYPES, filter_alert_type, lookback_start, project_layer_columns
from tacticlens.operators.joins import unresolved_reports
from tacticlens.operators.runs import count_series
from tacticlens.operators.search import search_alerts
from tacticlens.operators.watchlist import report_tag_techniques
from tacticlens.plans.common import DEFAULT_AS_OF, DEFAULT_PROJECT, current_alerts, current_reports, work_folder
from tacticlens.sources.exports import write_alert_export
from tacticlens.sources.layers import run_name, write_layers
from tacticlens.sources.published import attempt_folder, new_attempt, publish, read_published_layers
from tacticlens.sources.reports import invalid_report_docs
from tacticlens.tables import read_report_docs, read_techniques

BUILDERS = {"basic": L.basic_layer, "devices": L.devices_layer, "score": L.score_layer,
            "sensor_action": L.sensor_action_layer, "alert_count": L.alert_count_layer}


def project_layer_run(spark: SparkSession, folder: str, project: str = DEFAULT_PROJECT, run_ts=DEFAULT_AS_OF, days: int = 7,
                      names: dict[str, str] | None = None, descriptions: dict[str, str] | None = None, out: str | None = None) -> DataFrame:
    """Select a project's recent alerts, none left out, and publish all that follows from them under one run time.

    The run's folders hold the alerts as export files by type, the layers, the
    four count series, the report ids that no answer resolves and the unusable
    answers.  Readers see all of it or nothing.  ``names`` and ``descriptions``
    are given per layer.  Returns the documents of all published runs under ``out``.
    """
    if not project:
        raise ValueError("a run needs a project name")
    names, descriptions, out = names or {}, descriptions or {}, out or work_folder(spark, "runs")
    attempt = new_attempt()
    place = lambda kind: attempt_folder(out, kind, attempt)
    recent = search_alerts(current_alerts(spark, folder, lookback_start(days, run_ts)), ALL_TYPES, days=days, as_of=run_ts, rows=None).checkpoint()
    reports = current_reports(spark, folder).checkpoint()
    write_alert_export(recent, place("exports"), project)
    watchlist = filter_alert_type(recent, "WATCHLIST")
    unresolved_reports(recent, reports).write.parquet(place("unresolved_reports"))
    invalid_report_docs(read_report_docs(spark, folder)).write.parquet(place("invalid_report_docs"))

    rows = project_layer_columns(enrich_alerts(recent, read_techniques(spark, folder))).checkpoint()
    for name, series in count_series(rows).items():
        series.coalesce(1).write.json(place(f"series/{name}"))
    layers = L.watchlist_layer(report_tag_techniques(watchlist, reports), names.get("watchlist"),
                               descriptions.get("watchlist", L.WATCHLIST_DESCRIPTION))
    for layer, build in BUILDERS.items():
        layers = layers.unionByName(build(rows, names.get(layer), descriptions.get(layer, DEFAULT_DESCRIPTION)))
    write_layers(layers, place("layers"), project, run_ts)
    publish(spark, out, project, run_name(run_ts), attempt)
    return read_published_layers(spark, out)
