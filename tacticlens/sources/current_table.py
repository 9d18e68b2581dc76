"""The current-alerts table: the newest version of each alert, kept current by merging batches.

A merge only adds the batch's records.  Because "newest version wins" holds
in any order and for repeats, batches may be split and merged in any order
and merged again after a failure without changing the result.

Each merge adds files that every reader opens.  ``compact_current_table``
gathers the newest versions in one folder, from which readers then start.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tacticlens.operators.versions import latest_versions
from tacticlens.schemas import ALERT_COLUMNS
from tacticlens.sources.change_table import compact, compacted_upto, newest_rows, read_batches, write_batch


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    """The current alerts: one row per id, the one with the greatest ``last_update_time``."""
    return newest_rows(read_batches(spark, path)).select(*ALERT_COLUMNS)


def merge_alert_versions(spark: SparkSession, batch: DataFrame, path: str, number: int | None = None) -> None:
    """Upsert a batch of alert records into the current-alerts table at ``path``.

    A record replaces the row of its id when its ``last_update_time`` is later;
    an equal or older record changes nothing; unknown ids are inserted.
    ``number`` names the batch (by default the time in nanoseconds); merging
    the same number again replaces what the earlier attempt left.  Readers skip
    numbers that a compaction covers, so a batch with such a number is stored
    under the time.
    """
    upto = compacted_upto(spark, path)
    if number is None or (upto is not None and number <= upto):
        number = time.time_ns()
    write_batch(latest_versions(batch.select(*ALERT_COLUMNS)), path, number)


def compact_current_table(spark: SparkSession, path: str) -> None:
    """Gather the current alerts in one folder, so that readers skip all batches merged so far.

    Run it while no merge runs.  Stopped at any moment, it leaves the table as
    it was.  The folders of older batches stay, for the operator to remove.
    """
    compact(spark, path)
