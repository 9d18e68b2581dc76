"""Merges, streams and incremental runs: any batching, restarts, replays."""

import os
from datetime import timedelta

import pytest

from tacticlens.operators import aggregates as A
from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.operators.versions import latest_versions
from tacticlens.schemas import ALERTS, ENRICHED_COLUMNS
from tacticlens.plans import stream_jobs
from tacticlens.sources.change_table import compact
from tacticlens.sources.current_table import compact_current_table, merge_alert_versions, read_current_table
from tacticlens.streaming.enrich import stream_enrichment
from tacticlens.streaming.incremental import apply_batch as enrich_batch
from tacticlens.streaming.incremental import enriched_table, incremental_enrichment
from tacticlens.streaming.ingest import ingest_alerts
from tacticlens.streaming.tactic_counts import apply_batch as count_batch
from tacticlens.streaming.tactic_counts import read_tactic_counts, stream_tactic_counts
from tests import golden


def newer_versions(spark):
    """Later versions: a2 now tags T1098 only, a1 became a watchlist alert, a3 repeats as is."""
    rows = {r[0]: golden.alert_record(*r) for r in golden.ALERT_ROWS}
    a2 = dict(rows["a2"], last_update_time=golden.day(29) + timedelta(hours=5),
              threat_indicators=[golden._ind("h9", ["MITRE_T1098_X"])])
    a1 = dict(rows["a1"], last_update_time=golden.day(30) + timedelta(hours=1), type="WATCHLIST")
    return spark.createDataFrame([a2, a1, rows["a3"]], ALERTS)


def batches(spark):
    base = golden.alerts(spark)
    return [base.where("id < 'a4'"), newer_versions(spark), base.where("id >= 'a4'"), base.where("id = 'a3'")]


def all_rows(spark):
    out = None
    for b in batches(spark):
        out = b if out is None else out.unionByName(b)
    return out


def rows_of(df):
    return sorted(map(str, df.collect()))


def files_of(folder):
    return sorted((f, os.path.getmtime(os.path.join(folder, f))) for f in os.listdir(folder))


def lose_a_part(root, table, number):
    """Leave a batch as a run stopped while writing would: without its data files but one, and not marked complete."""
    folder = os.path.join(root, table, "changes", f"batch={number}")
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    for name in ["_SUCCESS", *(parts[1:] or parts)]:
        os.remove(os.path.join(folder, name))


def stage_files(spark, scratch, parts, start=0):
    """Copy each batch into the source folder as one Parquet file, in arrival order."""
    src = os.path.join(scratch, "source")
    os.makedirs(src, exist_ok=True)
    for i, part in enumerate(parts, start):
        tmp = os.path.join(scratch, f"stage{i}")
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, name), os.path.join(src, f"batch{i:03d}.parquet"))
    return src


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0], [1, 0, 3, 2]])
def test_merge_any_order_is_latest_version(spark, scratch, order):
    parts = batches(spark)
    for i in order:
        merge_alert_versions(spark, parts[i], scratch)
    expected = latest_versions(all_rows(spark))
    assert rows_of(read_current_table(spark, scratch)) == rows_of(expected)
    merge_alert_versions(spark, parts[order[0]], scratch)
    assert rows_of(read_current_table(spark, scratch)) == rows_of(expected)


def test_stream_ingest_survives_restarts(spark, scratch):
    parts = batches(spark)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    src = stage_files(spark, scratch, parts[:2])
    ingest_alerts(spark, src, table, ckpt, max_files_per_trigger=1)
    stage_files(spark, scratch, parts[2:], start=2)
    ingest_alerts(spark, src, table, ckpt, max_files_per_trigger=1)
    ingest_alerts(spark, src, table, ckpt)
    expected = all_rows(spark).dropDuplicates(["id", "last_update_time"])
    assert rows_of(spark.read.parquet(table)) == rows_of(expected)


def test_stream_enrichment_keeps_every_version(spark, scratch):
    parts = batches(spark)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    src = stage_files(spark, scratch, parts[:3])
    stream_enrichment(spark, src, golden.catalog(spark), table, ckpt, max_files_per_trigger=2)
    stage_files(spark, scratch, parts[3:], start=3)
    stream_enrichment(spark, src, golden.catalog(spark), table, ckpt)
    distinct = all_rows(spark).dropDuplicates(["id", "last_update_time"])
    expected = enrich_alerts(distinct, golden.catalog(spark))
    assert rows_of(spark.read.parquet(table).select(*ENRICHED_COLUMNS)) == rows_of(expected)


def test_stream_tactic_counts_follow_new_versions(spark, scratch):
    parts = batches(spark)
    root = os.path.join(scratch, "state")
    src = stage_files(spark, scratch, parts[:1])
    stream_tactic_counts(spark, src, golden.catalog(spark), root)
    first = {r.tactic: r["count"] for r in read_tactic_counts(spark, root).collect()}
    assert first == {"execution": 4, "persistence": 2, "privilege-escalation": 1}
    stage_files(spark, scratch, parts[1:], start=1)
    stream_tactic_counts(spark, src, golden.catalog(spark), root, max_files_per_trigger=1)
    expected = A.count_by_tactic(enrich_alerts(latest_versions(all_rows(spark)), golden.catalog(spark)))
    got = {r.tactic: r["count"] for r in read_tactic_counts(spark, root).collect()}
    assert got == {r.tactic: r["count"] for r in expected.collect()}
    assert got == {"execution": 1, "persistence": 1}


def test_tactic_count_batch_replay_is_idempotent(spark, scratch):
    parts = batches(spark)
    root = os.path.join(scratch, "state")
    count_batch(spark, parts[0], 0, golden.catalog(spark), root)
    count_batch(spark, parts[1], 1, golden.catalog(spark), root)
    count_batch(spark, parts[1], 1, golden.catalog(spark), root)
    got = {r.tactic: r["count"] for r in read_tactic_counts(spark, root).collect()}
    expected = A.count_by_tactic(enrich_alerts(latest_versions(parts[0].unionByName(parts[1])), golden.catalog(spark)))
    assert got == {r.tactic: r["count"] for r in expected.collect()}


@pytest.mark.parametrize("lost", ["contributions", "published", "both"])
def test_a_stop_inside_a_tactic_count_batch_loses_nothing(spark, scratch, lost):
    parts = batches(spark)
    for number, part in enumerate(parts[:3]):
        count_batch(spark, part, number, golden.catalog(spark), scratch)
    for table in ("contributions", "published") if lost == "both" else (lost,):
        lose_a_part(scratch, table, 2)
    count_batch(spark, parts[2], 2, golden.catalog(spark), scratch)
    expected = A.count_by_tactic(enrich_alerts(latest_versions(all_rows(spark)), golden.catalog(spark)))
    assert rows_of(read_tactic_counts(spark, scratch)) == rows_of(expected.select("tactic", "count"))


def test_a_stop_inside_an_enrichment_batch_loses_nothing(spark, scratch):
    parts = batches(spark)
    enrich_batch(spark, parts[0], 0, golden.catalog(spark), scratch)
    enrich_batch(spark, parts[1], 1, golden.catalog(spark), scratch)
    old = files_of(os.path.join(scratch, "enriched", "changes", "batch=0"))
    lose_a_part(scratch, "enriched", 1)
    enrich_batch(spark, parts[1], 1, golden.catalog(spark), scratch)
    expected = enrich_alerts(latest_versions(parts[0].unionByName(parts[1])), golden.catalog(spark))
    assert rows_of(enriched_table(spark, scratch)) == rows_of(expected)
    assert files_of(os.path.join(scratch, "enriched", "changes", "batch=0")) == old


def test_compacting_changes_no_result(spark, scratch):
    parts = batches(spark)
    every_time, never = os.path.join(scratch, "every"), os.path.join(scratch, "never")
    for number, part in enumerate(parts):
        for root, every in ((every_time, 1), (never, 100)):
            enrich_batch(spark, part, number, golden.catalog(spark), root, compact_every=every)
            count_batch(spark, part, number, golden.catalog(spark), root, compact_every=every)
    assert os.path.isdir(os.path.join(every_time, "enriched", "compacted", "upto=2"))
    count_batch(spark, parts[3], 3, golden.catalog(spark), every_time, compact_every=1)
    assert rows_of(enriched_table(spark, every_time)) == rows_of(enriched_table(spark, never))
    assert rows_of(read_tactic_counts(spark, every_time)) == rows_of(read_tactic_counts(spark, never))


def test_an_unfinished_compacted_folder_is_not_read(spark, scratch):
    parts = batches(spark)
    merge_alert_versions(spark, parts[0], scratch, 1)
    merge_alert_versions(spark, parts[1], scratch, 2)
    parts[0].limit(1).write.parquet(os.path.join(scratch, "compacted", "upto=2"))
    expected = rows_of(latest_versions(parts[0].unionByName(parts[1])))
    assert rows_of(read_current_table(spark, scratch)) == expected
    compact(spark, scratch)
    assert rows_of(read_current_table(spark, scratch)) == expected


def test_batches_merged_after_a_compaction_count_whatever_their_number(spark, scratch):
    parts = batches(spark)
    merge_alert_versions(spark, parts[2], scratch, 7)
    compact_current_table(spark, scratch)
    merge_alert_versions(spark, parts[1], scratch, 3)
    merge_alert_versions(spark, parts[2], scratch, 7)
    compact_current_table(spark, scratch)
    merge_alert_versions(spark, parts[0], scratch, 1)
    merge_alert_versions(spark, parts[3], scratch)
    assert rows_of(read_current_table(spark, scratch)) == rows_of(latest_versions(all_rows(spark)))


@pytest.mark.parametrize("job", ["stream_alert_ingest", "stream_enrich_alerts", "stream_tactic_counts", "incremental_enrichment"])
def test_jobs_resume_with_files_added_in_between(spark, scratch, job):
    folder = os.path.join(scratch, "tables")
    golden.catalog(spark).write.parquet(os.path.join(folder, "techniques.parquet"))
    alerts = os.path.join(folder, "alerts.parquet")
    parts = batches(spark)
    run = getattr(stream_jobs, job)
    parts[0].unionByName(parts[1]).write.parquet(alerts)
    run(spark, folder, os.path.join(scratch, "kept"))
    parts[2].unionByName(parts[3]).write.mode("append").parquet(alerts)
    resumed = rows_of(run(spark, folder, os.path.join(scratch, "kept")))
    assert resumed == rows_of(run(spark, folder))
    assert rows_of(run(spark, folder, os.path.join(scratch, "kept"))) == resumed


def test_incremental_enrichment_matches_full_rebuild(spark, scratch):
    parts = batches(spark)
    root = os.path.join(scratch, "state")
    src = stage_files(spark, scratch, parts[:1])
    incremental_enrichment(spark, src, golden.catalog(spark), root)
    before = rows_of(enriched_table(spark, root))
    incremental_enrichment(spark, src, golden.catalog(spark), root)
    assert rows_of(enriched_table(spark, root)) == before
    stage_files(spark, scratch, parts[1:], start=1)
    incremental_enrichment(spark, src, golden.catalog(spark), root, max_files_per_trigger=1)
    expected = enrich_alerts(latest_versions(all_rows(spark)), golden.catalog(spark))
    assert rows_of(enriched_table(spark, root)) == rows_of(expected)
    assert "a1" not in {r.id for r in enriched_table(spark, root).collect()}
