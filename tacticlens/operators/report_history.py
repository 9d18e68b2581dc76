"""What a threat report said at the time of an alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacticlens.functions.extract import technique_from_tag


def tag_technique_list(tags: str) -> Column:
    """The distinct technique ids that a list of report tags names, ascending; empty for none."""
    named = F.filter(F.transform(tags, lambda tag: technique_from_tag(tag)), lambda t: t.isNotNull())
    return F.coalesce(F.array_sort(F.array_distinct(named)), F.array().cast("array<string>"))


def reports_at_alert_time(alerts: DataFrame, answers: DataFrame) -> DataFrame:
    """For each alert with a report id, the report's last answer before the alert, and its techniques then and now.

    ``alerts`` are current alerts, ``answers`` all valid report answers with
    report_id, report_title, report_tags, fetched_at and body.  Of answers fetched at
    the same moment, the one with the greater body counts.  Alerts older than the first
    answer get nulls.

    Each day of a report gets its own answers and the last one from before that
    day.  An alert then needs only the row of its day, so neither a report that
    most alerts name nor one looked up for years gathers in one task.
    """
    answer = F.struct("report_title", tag_technique_list("report_tags").alias("techniques"))
    told = (answers.groupBy("report_id", "fetched_at").agg(F.max_by(answer, "body").alias("answer"))
            .select("report_id", F.to_date("fetched_at").alias("day"), F.struct("fetched_at", "answer").alias("told")))
    asked = (alerts.where("report_id is not null")
             .select("id", "report_id", "create_time", F.to_date("create_time").alias("day")))
    days = (asked.select("report_id", "day", F.lit(None).cast(told.schema["told"].dataType).alias("told"))
            .distinct().unionByName(told)
            .groupBy("report_id", "day").agg(F.collect_list("told").alias("of_day")))
    of_report = Window.partitionBy("report_id").orderBy("day")
    newest = F.array_max("of_day")
    days = (days.withColumn("before", F.last(newest, ignorenulls=True).over(of_report.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("now", F.last(newest, ignorenulls=True).over(
                of_report.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    then = F.coalesce(F.array_max(F.filter("of_day", lambda t: t["fetched_at"] <= F.col("create_time"))), F.col("before"))
    return (asked.join(days, ["report_id", "day"]).withColumn("then", then)
            .select("id", "report_id", "then.fetched_at", "then.answer.report_title",
                    F.col("then.answer.techniques").alias("techniques_then"),
                    F.col("now.answer.techniques").alias("techniques_now")))
