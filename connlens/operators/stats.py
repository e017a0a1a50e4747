"""Exact order statistics that stay distributed when one group is huge.

A per-group window over raw values would put a hot group (for example the
half of all connections with no detected service) into one task.  Instead
the lower median is found in two aggregation passes:

1. count values per (group, coarse bucket) with a monotone bucket function,
   and locate the bucket that holds the target rank from the bucket counts
   (a handful of rows per group);
2. count distinct values only inside that bucket and walk their cumulative
   counts to the exact value.

Both passes are hash aggregations with map-side partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of the magnitude; the bucket range covers 2**-60..2**60.
_BUCKETS_PER_OCTAVE = 64


def _bucket(v: Column) -> Column:
    x = v.cast("double")
    mag = F.floor(F.log2(F.abs(x) + F.lit(1.0)) * F.lit(_BUCKETS_PER_OCTAVE))
    return (F.signum(x) * (mag + F.lit(1))).cast("bigint")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_r_{c}" for c in keys])


def lower_median(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 out_col: str = "median") -> DataFrame:
    """Per group, the smallest value d with at least half of the values <= d.

    NULL values are ignored.  Returns ``group_cols + [out_col]`` with the
    value's original type.
    """
    g = list(group_cols)
    vals = df.where(F.col(value_col).isNotNull()).select(*g, F.col(value_col).alias("_v"))
    vals = vals.withColumn("_b", _bucket(F.col("_v")))
    by_bucket = vals.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    wb = Window.partitionBy(*g).orderBy("_b")
    located = (by_bucket
               .withColumn("_n", F.sum("_nb").over(Window.partitionBy(*g)))
               .withColumn("_cum", F.sum("_nb").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_rank", F.floor((F.col("_n") + F.lit(1)) / F.lit(2)))
               .where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_nb") < F.col("_rank")))
               .select(*g, "_b", (F.col("_rank") - (F.col("_cum") - F.col("_nb"))).alias("_need")))
    inside = (null_safe_join(vals, located, g + ["_b"], "left_semi")
              .groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_nv")))
    wv = Window.partitionBy(*g).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    walked = (null_safe_join(inside, located.drop("_b"), g, "inner")
              .withColumn("_cv", F.sum("_nv").over(wv))
              .where((F.col("_cv") >= F.col("_need")) & (F.col("_cv") - F.col("_nv") < F.col("_need"))))
    return walked.select(*g, F.col("_v").alias(out_col))
