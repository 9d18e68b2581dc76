"""Numbered pages, incidents and histories against plain Python on small tables."""

import json
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tacticlens.operators.incidents import device_incidents
from tacticlens.operators.numbering import numbered
from tacticlens.schemas import ALERTS
from tacticlens.sources.state_history import add_to_history, read_history, state_periods
from tests import golden

START = datetime(2026, 6, 1, tzinfo=timezone.utc)


def test_numbers_have_no_gaps_in_any_group(spark, scratch):
    rows = [(None if i % 3 == 0 else f"g{i % 2}", i // 4, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, k int, i int").repartition(7)
    found = defaultdict(list)
    for r in numbered(df, os.path.join(scratch, "n"), ["g"], [F.col("k").desc()]).collect():
        found[r.g].append((r.position, -r.k))
    assert sum(map(len, found.values())) == 5000
    for places in found.values():
        places.sort()
        assert [p for p, _ in places] == list(range(len(places)))
        assert [k for _, k in places] == sorted(k for _, k in places)
    assert numbered(df.limit(0), os.path.join(scratch, "none"), ["g"], [F.col("k").asc()]).count() == 0


def many_alerts(spark, n):
    base = golden.alerts(spark).where("id = 'a1'").drop("id", "first_event_time", "type")
    # Made-up alerts: ties and gaps in time, two types.
    return spark.range(n).selectExpr("concat('n', id) AS id", "if(id % 10 = 0, null, timestamp_seconds(id div 3)) AS first_event_time",
                                     "if(id % 4 = 0, 'WATCHLIST', 'CB_ANALYTICS') AS type").join(base).select(*[f.name for f in ALERTS.fields])


def plain_incidents(alerts, gap):
    found = []
    for device in {a[0] for a in alerts}:
        rows = sorted((a[1:] for a in alerts if a[0] == device), key=lambda a: a[0])
        groups = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[0] - before[0] > gap:
                groups.append([])
            groups[-1].append(row)
        for g in groups:
            first = {}
            for time, _, tactics in g:
                for t in tactics:
                    first.setdefault(t, time)
            levels = [s for _, s, _ in g if s is not None]
            found.append((device, g[0][0], g[-1][0], len(g), max(levels, default=None), sorted(first, key=lambda t: (first[t], t))))
    return sorted(found, key=lambda x: x[:2])


def test_incidents_by_pauses(spark):
    rng = random.Random(6)
    gap = timedelta(hours=1)
    # Made-up alerts: pauses around the limit, one device with half of them.
    alerts, time = [], START
    for i in range(800):
        time += rng.choice([timedelta(0), timedelta(minutes=1), timedelta(minutes=40), gap, gap + timedelta(microseconds=1), timedelta(hours=9)])
        alerts.append((rng.choice([1, 1, 2, 3]), time, rng.choice([None, 3, 9]), rng.sample(["a", "b", "c"], rng.randrange(3))))
    current = spark.createDataFrame([(str(i), d, t, None if i % 2 else t, s) for i, (d, t, s, _) in enumerate(alerts)] + [("x", None, START, START, 1)],
                                    "id string, device_id long, create_time timestamp, first_event_time timestamp, severity int")
    tactics = spark.createDataFrame([(str(i), t) for i, a in enumerate(alerts) for t in a[3] + a[3]], "id string, tactic string")
    found = device_incidents(current, current.join(tactics, "id"), gap).orderBy("device_id", "started").collect()
    utc = lambda t: t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t
    as_utc = [(r.device_id, utc(r.started.astimezone(timezone.utc)), utc(r.ended.astimezone(timezone.utc)), r.alerts, r.max_severity, r.tactics) for r in found]
    assert as_utc == plain_incidents(alerts, gap)


def test_history_is_the_same_however_batches_arrive(spark, scratch):
    rng = random.Random(7)
    rows = [(f"a{i % 40}", START + timedelta(hours=rng.randrange(60)), rng.choice(["OPEN", "OPEN", "DISMISSED"]), rng.choice([None, 5]), None)
            for i in range(600)]
    rows = list({r[:2]: r for r in rows}.values())
    schema = "id string, last_update_time timestamp, workflow_state string, severity int, sensor_action string"
    whole = sorted(map(str, state_periods(spark.createDataFrame(rows, schema)).collect()))
    for attempt in range(2):
        rng.shuffle(rows)
        path = os.path.join(scratch, str(attempt))
        for number, cut in enumerate(range(0, len(rows), 150)):
            batch = spark.createDataFrame(rows[cut:cut + 150] + rows[:20], schema)
            add_to_history(batch, path, number)
            if number == 1:
                add_to_history(batch, path, number)
        assert sorted(map(str, read_history(spark, path).collect())) == whole
    last = defaultdict(int)
    for r in read_history(spark, path).collect():
        last[r.id] += r.valid_to is None
    assert set(last.values()) == {1}


def test_a_late_record_splits_and_joins_periods(spark):
    hour = lambda n: START + timedelta(hours=n)
    schema = "id string, last_update_time timestamp, workflow_state string, severity int, sensor_action string"
    record = lambda n, state: ("a", hour(n), state, 1, None)
    periods = lambda rows: [(r.workflow_state, r.versions) for r in state_periods(spark.createDataFrame(rows, schema)).orderBy("valid_from").collect()]
    early = [record(1, "OPEN"), record(5, "OPEN"), record(9, "DISMISSED")]
    assert periods(early) == [("OPEN", 2), ("DISMISSED", 1)]
    assert periods(early + [record(3, "DISMISSED")]) == [("OPEN", 1), ("DISMISSED", 1), ("OPEN", 1), ("DISMISSED", 1)]
