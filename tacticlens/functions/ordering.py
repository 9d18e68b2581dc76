"""Deterministically ordered lists built inside an aggregation.

``collect_list`` promises no order, even after a sort, because partial
aggregates are merged in task order.  Lists are therefore collected as
structs that lead with non-null sort keys and sorted inside the group with
``array_sort``; the value field is then taken out, which copies no values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def newest_first_key(ts) -> list[Column]:
    """Sort keys that put the latest time first and nulls last, ascending."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [ts.isNull(), F.coalesce(-F.unix_micros(ts), F.lit(0))]


def ordered_list(value, keys: list[Column], when: Column | None = None) -> Column:
    """Aggregate: the values of a group ordered by ascending, non-null keys.

    ``when`` excludes rows from the list (they may still count elsewhere in
    the same aggregation).
    """
    value = F.col(value) if isinstance(value, str) else value
    fields = [k.alias(f"k{i}") for i, k in enumerate(keys)] + [value.alias("v")]
    item = F.struct(*fields)
    if when is not None:
        item = F.when(when, item)
    return F.array_sort(F.collect_list(item)).getField("v")
