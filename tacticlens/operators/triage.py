"""How long alerts wait until somebody dismisses them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacticlens.operators.numbering import numbered

MICROS_PER_HOUR = 3_600_000_000


def triage_times(alerts: DataFrame, path: str) -> DataFrame:
    """Per tenant and severity: alerts, closed alerts, and the median and 90th percentile of their waits in hours.

    ``alerts`` are records as exported, older versions included; copies change
    nothing.  An alert is closed when it is first DISMISSED, even if it is
    reopened later.  Tenant, severity and creation time are those of its newest
    record.  Both percentiles are waits that occur, and null while no alert is closed.

    Waits are put in order by many tasks, through the new folder ``path``, so a
    tenant with most of the alerts is no burden to a single one.
    """
    newest = F.max_by(F.struct("org_key", "severity", "create_time"), "last_update_time").alias("newest")
    closed_at = F.min(F.when(F.col("workflow_state") == "DISMISSED", F.col("last_update_time"))).alias("closed_at")
    each = (alerts.groupBy("id").agg(newest, closed_at)
            .select("newest.org_key", "newest.severity",
                    (F.unix_micros("closed_at") - F.unix_micros("newest.create_time")).alias("wait")))
    groups = each.groupBy("org_key", "severity").agg(F.count("*").alias("alerts"), F.count("wait").alias("closed"))

    waits = numbered(each.where("wait is not null"), path, ["org_key", "severity"], [F.col("wait")])
    hours = F.col("w.wait") / MICROS_PER_HOUR
    no_longer = F.col("w.position") + 1  # closed alerts that waited at most as long
    percentiles = (waits.alias("w").join(groups.alias("g"), _same_group("w", "g"))
                   .groupBy("g.org_key", "g.severity")
                   .agg(F.min(F.when(no_longer * 2 >= F.col("g.closed"), hours)).alias("median_hours"),
                        F.min(F.when(no_longer * 10 >= F.col("g.closed") * 9, hours)).alias("p90_hours")))
    return (groups.alias("g").join(percentiles.alias("p"), _same_group("g", "p"), "left")
            .select("g.*", "p.median_hours", "p.p90_hours"))


def _same_group(a: str, b: str):
    return (F.col(f"{a}.org_key") == F.col(f"{b}.org_key")) & F.col(f"{a}.severity").eqNullSafe(F.col(f"{b}.severity"))
