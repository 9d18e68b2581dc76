"""How far techniques spread in each tenant, compared with the period before and with other tenants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tacticlens.operators.filters import lookback_condition


def customer_briefing(alerts: DataFrame, enriched: DataFrame, days: int, as_of) -> DataFrame:
    """One row per tenant and technique seen in the last ``days`` days before ``as_of`` or in as many days before those.

    ``alerts`` are current alerts of all types and ``enriched`` their rows with
    techniques, both cut to the two periods.  ``device_share`` is the
    part of the tenant's devices with alerts that show the technique;
    ``peer_share`` is the mean of that over all other tenants with alerts in this
    period, null if there are none.
    """
    now = lookback_condition(days, as_of)
    # Devices are reduced to one row before they are counted, so a busy device or technique is spread over many tasks.
    seen = [F.max(now).alias("now"), F.max(~now).alias("before")]
    spread = (enriched.groupBy("org_key", "technique_id", "device_id").agg(*seen)
              .groupBy("org_key", "technique_id")
              .agg(F.count(F.when(F.col("now"), F.col("device_id"))).alias("devices"),
                   F.count(F.when(F.col("before"), F.col("device_id"))).alias("previous_devices")))
    tenants = (alerts.groupBy("org_key", "device_id").agg(*seen)
               .groupBy("org_key")
               .agg(F.count(F.when(F.col("now"), F.col("device_id"))).alias("tenant_devices"), F.max("now").cast("int").alias("active"))
               .withColumn("peers", F.sum("active").over(Window.partitionBy()) - F.col("active")))  # one row per tenant
    share = F.when(F.col("tenant_devices") > 0, F.col("devices") / F.col("tenant_devices")).otherwise(F.lit(0.0))
    # The others' shares are added up from both sides: subtracting a tenant's own from the total would leave rounding errors.
    others = [Window.partitionBy("technique_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
              for order in (F.col("org_key").asc(), F.col("org_key").desc())]
    of_others = sum(F.coalesce(F.sum("device_share").over(w), F.lit(0.0)) for w in others)
    return (spread.join(tenants, "org_key").withColumn("device_share", share)
            .withColumn("peer_share", F.when(F.col("peers") > 0, of_others / F.col("peers")))
            .select("org_key", "technique_id", "devices", "previous_devices", "device_share", "peer_share"))
