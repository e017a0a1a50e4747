"""Publishing results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, by: str, fmt: str = "parquet") -> None:
    """Write ``df`` with one folder per value of ``by`` (parquet, json or csv).

    Rows are first hash-partitioned on ``by`` so each folder gets one file
    per value instead of one per upstream task; overwrite mode makes a rerun
    replace the previous output.
    """
    writer = df.repartition(by).write.mode("overwrite").partitionBy(by).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
