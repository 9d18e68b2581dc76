"""Count series, per-technique lists and summaries over enriched rows.

Counts are plain ``groupBy().count()``: partial aggregation combines rows
inside each map task, so a dominant technique or device costs one row per
task in the shuffle.  Distinct counts are planned by Spark as a two-level
aggregation whose first shuffle is keyed on (group, id), which spreads hot
groups across tasks.  Lists are pre-aggregated to one row per distinct item,
sorted hour by hour in parallel, and joined in the hours' order.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacticlens.functions.extract import alert_action_label, join_list, techniques_named_by_ttp
from tacticlens.functions.layers import json_inside
from tacticlens.functions.ordering import newest_first_key, ordered_list
from tacticlens.operators.filters import drop_revoked

ALERT_LIST_SEP = ",\n\n"
DEVICE_LIST_SEP = ", "
HOUR = 3_600_000_000  # microseconds


def count_by(df: DataFrame, key: str, order_by_count: bool = True, distinct_alerts: bool = False) -> DataFrame:
    """``(key, count)`` over rows with a non-null key.

    ``distinct_alerts`` counts distinct alert ids instead of rows.
    """
    rows = df.where(F.col(key).isNotNull())
    if distinct_alerts:
        counts = rows.groupBy(key).agg(F.count_distinct("id").alias("count"))
    else:
        counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    if order_by_count:
        return counts.orderBy(F.col("count").asc(), F.col(key).asc())
    return counts.orderBy(F.col(key).asc())


def count_by_severity(enriched: DataFrame, distinct_alerts: bool = False) -> DataFrame:
    """Rows per severity, ascending severity; the severity bar chart."""
    return count_by(enriched, "severity", order_by_count=False, distinct_alerts=distinct_alerts)


def count_by_tactic(enriched: DataFrame, distinct_alerts: bool = False) -> DataFrame:
    """Rows per tactic, ascending count then tactic; the tactic bar chart."""
    return count_by(enriched, "tactic", distinct_alerts=distinct_alerts)


def count_by_technique(enriched: DataFrame, distinct_alerts: bool = False) -> DataFrame:
    """Rows per technique display name; ids sharing a name merge."""
    return count_by(enriched, "technique", distinct_alerts=distinct_alerts)


def technique_scores(enriched: DataFrame, distinct_alerts: bool = False) -> DataFrame:
    """Rows per technique id, ascending count then id; the score layer's scores."""
    return count_by(enriched, "technique_id", distinct_alerts=distinct_alerts)


def tactic_radar_series(tactic_counts: DataFrame) -> DataFrame:
    """Tactic counts as two parallel lists ``theta`` and ``r``, ascending count.

    The input has one row per tactic, a set bounded by the catalog.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col("count"), F.col("tactic"))))
    return tactic_counts.agg(pairs.alias("_pairs")).select(
        F.transform("_pairs", lambda p: p["tactic"]).alias("theta"),
        F.transform("_pairs", lambda p: p["count"]).alias("r"),
    )


def alerts_by_named_technique(ttps: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(technique_id, alerts)``: distinct alerts whose tags name each live technique or sub-technique.

    A sub-technique also counts for its parent.  Catalog rows that don't say
    whether they are sub-techniques are left out.
    """
    live = drop_revoked(catalog).where("x_mitre_is_subtechnique is not null").select("technique_id").distinct()
    named = ttps.select("id", F.explode(techniques_named_by_ttp("threat_indicators_ttps")).alias("technique_id"))
    return named.join(live, "technique_id").groupBy("technique_id").agg(F.count_distinct("id").alias("alerts"))


def max_technique_score(enriched: DataFrame) -> DataFrame:
    """One row: the largest technique score, null with no rows."""
    return technique_scores(enriched).agg(F.max("count").alias("max_count"))


def distinct_alerts_by(enriched: DataFrame, key: str) -> DataFrame:
    """``(key, alerts)``: distinct alert ids per non-null key."""
    return enriched.where(F.col(key).isNotNull()).groupBy(key).agg(F.count_distinct("id").alias("alerts"))


def tactic_technique_pairs(enriched: DataFrame) -> DataFrame:
    """Distinct ``(tactic, technique_id)``; a null tactic is a pair of its own."""
    return enriched.select("tactic", "technique_id").distinct()


def _sorted_hours(rows: DataFrame, group: list[str], value: str, time: str, when: Column | None = None, **counts: Column) -> DataFrame:
    """Per group and hour of ``time``, the sorted values in ``_values``, and the ``counts``."""
    keys = newest_first_key(time) + [F.col(value)]
    return (rows.groupBy(*group, F.floor(F.unix_micros(time) / HOUR).alias("_hour"))
            .agg(ordered_list(value, keys, when=when).alias("_values"), *(c.alias(n) for n, c in counts.items())))


def _by_hour(value: str) -> Column:
    """Aggregate: what ``_sorted_hours`` gave per hour, the newest hour first."""
    return ordered_list(value, [F.col("_hour").isNull(), F.coalesce(-F.col("_hour"), F.lit(0))])


def newest_first_lists(rows: DataFrame, group: list[str], value: str, time: str, name: str,
                       when: Column | None = None, **counts: Column) -> DataFrame:
    """Per group, the values as one list ``name``: latest ``time`` first, nulls last, ties by value.

    Every hour of a group is sorted by itself, so a group that holds a large
    share of all rows is sorted by many tasks; the last step only puts the
    hours' lists in order.  ``when`` excludes rows from the list.  ``counts``
    are aggregates that add up over the hours.
    """
    hours = _sorted_hours(rows, group, value, time, when, **counts)
    return hours.groupBy(*group).agg(F.flatten(_by_hour("_values")).alias(name),
                                     *(F.sum(n).alias(n) for n in counts))


def newest_first_json(rows: DataFrame, group: list[str], value: str, time: str, sep: str,
                      when: Column | None = None, **counts: Column) -> DataFrame:
    """The lists of ``newest_first_lists``, joined by ``sep``, as the inside of a JSON string in ``list_json``.

    Each hour's values become one text at once.  A group is never held as
    single values, which would take several times the text's memory.
    """
    listed = F.col(value).isNotNull() if when is None else when & F.col(value).isNotNull()
    hours = _sorted_hours(rows, group, value, time, listed, **counts)
    text = F.when(F.size("_values") > 0, json_inside(F.array_join("_values", sep)))
    return (hours.withColumn("_text", text).groupBy(*group)
            .agg(F.concat_ws(json.dumps(sep)[1:-1], _by_hour("_text")).alias("list_json"),
                 *(F.sum(n).alias(n) for n in counts)))


def devices_by_technique(enriched: DataFrame, max_items: int | None = None, as_json: bool = False) -> DataFrame:
    """Per (tactic, technique_id), the distinct device names, newest first.

    A device ranks by its latest ``first_event_time`` among the pair's rows,
    nulls last, ties by name.  A pair whose devices are all null keeps an
    empty list.  ``max_items`` keeps the newest names only.  ``as_json`` gives
    the joined list as the inside of a JSON string in ``list_json`` instead.
    """
    per_device = (enriched.where(F.col("tactic").isNotNull())
                  .groupBy("tactic", "technique_id", "device_name")
                  .agg(F.max("first_event_time").alias("_newest")))
    named = F.col("device_name").isNotNull()
    if max_items is not None:
        keys = newest_first_key("_newest") + [F.col("device_name")]
        rank = F.row_number().over(Window.partitionBy("tactic", "technique_id", named).orderBy(*keys))
        per_device = per_device.withColumn("_keep", named & (rank <= max_items))
        named = F.col("_keep")
    if as_json:
        return newest_first_json(per_device, ["tactic", "technique_id"], "device_name", "_newest", DEVICE_LIST_SEP, when=named)
    lists = newest_first_lists(per_device, ["tactic", "technique_id"], "device_name", "_newest", "devices", when=named)
    return lists.withColumn("devices_text", join_list("devices", DEVICE_LIST_SEP))


def alert_actions_by_technique(enriched: DataFrame, max_items: int | None = None,
                               with_row_count: bool = False, as_json: bool = False) -> DataFrame:
    """Per technique, the distinct (device, alert, action) labels, newest alert first.

    ``score`` counts the distinct combinations; with ``max_items`` the list
    keeps the newest labels but the score stays the full count.
    ``with_row_count`` adds ``row_count``, the technique's enriched rows,
    from the same aggregation.  ``as_json`` gives the joined list as the
    inside of a JSON string in ``list_json`` instead.
    """
    combos = (enriched.groupBy("technique_id", "device_name", "id", "sensor_action")
              .agg(F.max("first_event_time").alias("_newest"), F.count(F.lit(1)).alias("_rows"))
              .withColumn("_label", alert_action_label("id", "sensor_action")))
    return _scored_lists(combos, "_label", max_items, with_row_count, as_json)


def alert_ids_by_technique(enriched: DataFrame, dedupe: bool = False, max_items: int | None = None,
                           with_row_count: bool = False, as_json: bool = False) -> DataFrame:
    """Per technique, the alert id of every enriched row, newest first.

    Repeats are kept (one per indicator, tag and tactic row), so ``score``
    equals the technique's row count.  ``dedupe`` keeps each id once and
    scores distinct alerts.  ``max_items`` caps the list, not the score.
    ``with_row_count`` adds ``row_count``, the technique's enriched rows.
    ``as_json`` gives the joined list as the inside of a JSON string in
    ``list_json`` instead.
    """
    if dedupe:
        rows = enriched.groupBy("technique_id", "id").agg(
            F.max("first_event_time").alias("_newest"), F.count(F.lit(1)).alias("_rows"))
    else:
        rows = enriched.select("technique_id", "id", F.col("first_event_time").alias("_newest"),
                               F.lit(1).cast("bigint").alias("_rows"))
    return _scored_lists(rows, "id", max_items, with_row_count, as_json)


def _scored_lists(rows: DataFrame, value: str, max_items: int | None, with_row_count: bool, as_json: bool) -> DataFrame:
    counts = {"score": F.count(F.lit(1)), "row_count": F.sum("_rows")}
    text = join_list("alerts", ALERT_LIST_SEP)
    if max_items is not None:
        lists = _capped_lists(rows, value, newest_first_key("_newest") + [F.col(value)], max_items)
        if as_json:
            lists = lists.withColumn("list_json", json_inside(text))
    elif as_json:
        lists = newest_first_json(rows, ["technique_id"], value, "_newest", ALERT_LIST_SEP, **counts)
    else:
        lists = newest_first_lists(rows, ["technique_id"], value, "_newest", "alerts", **counts)
    extra = ["row_count"] if with_row_count else []
    listed = ["list_json"] if as_json else ["alerts", text.alias("alerts_text")]
    return lists.select("technique_id", "score", *listed, *extra)


def _capped_lists(rows: DataFrame, value: str, keys, max_items: int) -> DataFrame:
    """Full counts and the first ``max_items`` list values per technique, from one aggregation.

    Equal list items (same technique, sort keys and value) are first combined
    into one row with their multiplicity ``_n``; the scores sum it and the
    capped list takes the first ``max_items`` items, each repeated ``_n``
    times, then cut to ``max_items``.  Both branches start from the same
    aggregation, so Spark runs its scan and shuffles once and reuses the
    exchange.  The rank filter runs as a window group limit before the
    shuffle on technique, so a dominant technique never sends all its rows to
    one task.  Spark plans that limit for caps up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default);
    larger caps stay exact but rank each technique's items in one task.
    """
    key_cols = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    items = (rows.select("technique_id", F.col(value).alias("_v"), "_rows", *key_cols)
             .groupBy("technique_id", *[f"_k{i}" for i in range(len(keys))], "_v")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("_rows").alias("_rows")))
    item_keys = [F.col(f"_k{i}") for i in range(len(keys))]
    scores = items.groupBy("technique_id").agg(F.sum("_n").alias("score"), F.sum("_rows").alias("row_count"))
    rank = F.row_number().over(Window.partitionBy("technique_id").orderBy(*item_keys))
    first = items.withColumn("_rank", rank).where(F.col("_rank") <= max_items)
    runs = first.groupBy("technique_id").agg(ordered_list(F.array_repeat("_v", F.col("_n").cast("int")),
                                                          item_keys).alias("_runs"))
    capped = runs.select("technique_id", F.slice(F.flatten("_runs"), 1, max_items).alias("alerts"))
    return scores.join(capped, "technique_id", "left")


def technique_counts_and_alerts(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: ``count`` of enriched rows and ``alerts``, distinct ids."""
    return enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.count_distinct("id").alias("alerts"))


def device_technique_summary(enriched: DataFrame) -> DataFrame:
    """Per device name: its techniques, their number, distinct alerts, top severity."""
    per_pair = (enriched.where(F.col("device_name").isNotNull())
                .groupBy("device_name", "technique_id", "id")
                .agg(F.max("severity").alias("_sev")))
    techniques = per_pair.groupBy("device_name").agg(
        F.array_sort(F.collect_set("technique_id")).alias("techniques"),
        F.count_distinct("id").alias("alerts"),
        F.max("_sev").alias("max_severity"),
    )
    return techniques.select(
        "device_name", "techniques", F.size("techniques").cast("bigint").alias("technique_count"),
        "alerts", "max_severity")


def tactic_severity_matrix(enriched: DataFrame) -> DataFrame:
    """``(tactic, severity, count)``: enriched rows per tactic and severity, a heat map's cells.

    Rows without a tactic are left out; a null severity is a cell of its own.
    """
    return (enriched.where(F.col("tactic").isNotNull())
            .groupBy("tactic", "severity").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("tactic").asc(), F.col("severity").asc_nulls_first()))


def technique_score_trend(enriched: DataFrame, unit: str = "week", column: str = "create_time") -> DataFrame:
    """``(period, technique_id, count)``: technique scores per calendar period of ``column``.

    ``unit`` is a ``date_trunc`` unit (weeks start on Monday), taken in UTC
    whatever the session's time zone; rows whose time is null are left out.
    """
    zone = F.current_timezone()
    period = F.from_utc_timestamp(F.date_trunc(unit, F.to_utc_timestamp(column, zone)), zone)
    return (enriched.where(F.col(column).isNotNull())
            .groupBy(period.alias("period"), "technique_id").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("period", "technique_id"))


def device_exposure_trend(enriched: DataFrame) -> DataFrame:
    """``(device_id, week_start, techniques, change)``: distinct techniques per device and week.

    Weeks start on Monday in UTC whatever the session's time zone.  ``change``
    compares with the calendar week before, which counts as 0 when the device
    has no rows in it.  Rows without a device id or creation time are left out.
    """
    week = F.date_trunc("week", F.to_utc_timestamp("create_time", F.current_timezone())).cast("date")
    weekly = (enriched.where(F.col("device_id").isNotNull() & F.col("create_time").isNotNull())
              .groupBy("device_id", week.alias("week_start")).agg(F.count_distinct("technique_id").alias("techniques")))
    earlier = Window.partitionBy("device_id").orderBy("week_start")
    follows = F.date_add(F.lag("week_start").over(earlier), 7) == F.col("week_start")
    before = F.when(follows, F.lag("techniques").over(earlier)).otherwise(0)
    return weekly.withColumn("change", F.col("techniques") - before)


def approx_devices_by_technique(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per technique, a HyperLogLog++ estimate of distinct device names.

    The sketch has a fixed size per group, so the cost does not grow with
    the number of devices; ``rsd`` is the relative standard deviation.
    """
    return enriched.groupBy("technique_id").agg(
        F.approx_count_distinct("device_name", rsd).cast("double").alias("devices_estimate"))


def collapse_alert_groups(alerts: DataFrame, keys=("device_username", "reason"), with_size: bool = True) -> DataFrame:
    """One alert per group of equal key values (nulls form their own group).

    The representative is the latest ``first_event_time`` (nulls last), ties
    by the smaller id.  It is chosen by ``min_by`` in a grouped aggregation,
    whose partial step reduces each map task to one row per group, so a
    group holding a large share of all alerts is never gathered in one task.
    """
    columns = alerts.columns
    order = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(newest_first_key("first_event_time"))],
                     F.col("id").alias("k_id"))
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    picked = alerts.groupBy(*keys).agg(
        F.min_by(row, order).alias("_row"), F.count(F.lit(1)).alias("group_size"))
    out = picked.select("_row.*", "group_size")
    return out if with_size else out.drop("group_size")
