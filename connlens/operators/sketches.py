"""Approximate summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its mergeable quantile summaries (``percentile_approx``); both are
partial aggregates, so a hot group costs one small sketch per task.

Heavy hitters use the Misra-Gries summary: each partition counts its keys
with pandas over Arrow batches and keeps at most ``capacity`` counters
(subtracting the (capacity+1)-th largest count from all, the standard
mergeable reduction); Spark then sums the per-partition counters per key.
Every estimate undercounts by at most N / (capacity + 1).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def misra_gries(df: DataFrame, key_col: str, capacity: int = 2000) -> DataFrame:
    """Per-key lower-bound counts (key, n) plus each partition's row total.

    Returns rows (key STRING, n BIGINT, total BIGINT): counter rows have
    total NULL, and one row per partition carries that partition's row count.
    """
    schema = T.StructType([T.StructField("key", T.StringType()),
                           T.StructField("n", T.LongType()),
                           T.StructField("total", T.LongType())])

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            vc = pdf[key_col].value_counts(dropna=True)
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > 4 * capacity:
                counts = _reduce(counts, capacity)
        counts = _reduce(counts, capacity)
        out = pd.DataFrame({"key": counts.index.astype(str), "n": counts.values.astype("int64"),
                            "total": pd.array([None] * len(counts), dtype="Int64")})
        yield pd.concat([out, pd.DataFrame({"key": [None], "n": [0], "total": [rows]})],
                        ignore_index=True)

    return df.select(key_col).mapInPandas(summarize, schema)


def heavy_hitters(df: DataFrame, key_col: str, min_share: float = 0.01,
                  capacity: int = 2000) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with estimated counts.

    Reported: every key whose estimate reaches ``min_share * N - N /
    (capacity + 1)``, so no key with a true share >= ``min_share`` is missed,
    and (with the default capacity) no key below 0.009 N is reported.
    """
    summary = misra_gries(df, key_col, capacity)
    merged = summary.groupBy("key").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    total = merged.where(F.col("key").isNull()).select("total").first()
    n_rows = int(total[0]) if total and total[0] is not None else 0
    threshold = min_share * n_rows - n_rows / (capacity + 1)
    return (merged.where(F.col("key").isNotNull() & (F.col("n") >= F.lit(threshold))
                         & (F.col("n") > 0))
            .select(F.col("key").alias(key_col), F.col("n").cast("double").alias("n_conn")))
