"""Running totals along time that stay exact when one key holds most rows.

A window over a key's whole history would put that history into one task.  Here time is
cut into buckets: each bucket is totalled first, the totals before a bucket are carried
over, and only the rows of one key and bucket are ordered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Microseconds in a bucket: ten minutes.
BUCKET = 600 * 1_000_000


def running(rows: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Sequence[str] = (),
            greatest: Sequence[str] = ()) -> DataFrame:
    """Replace columns by their running sum or running maximum over each key, in ``order``.

    The first column of ``order`` is a time in microseconds; a row counts itself and all
    before it.  Keys are never null.  Rows that tie in the whole order may take either turn.
    """
    parts = [*keys, "_bucket"]
    cut = rows.withColumn("_bucket", F.floor(F.col(order[0]) / BUCKET))
    totals = cut.groupBy(*parts).agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in greatest])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*parts, *[F.sum(c).over(earlier).alias(f"_before_{c}") for c in sums],
                            *[F.max(c).over(earlier).alias(f"_before_{c}") for c in greatest])
    within = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = {c: F.coalesce(F.col(f"_before_{c}"), F.lit(0)) + F.coalesce(F.sum(c).over(within), F.lit(0)) for c in sums}
    out |= {c: F.greatest(f"_before_{c}", F.max(c).over(within)) for c in greatest}
    return cut.join(carried, parts).select(*[out.get(c, F.col(c)).alias(c) for c in rows.columns])
