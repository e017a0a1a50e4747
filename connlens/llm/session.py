"""Session settings for jobs that pass whole texts to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

from connlens.session import prepare_session

#: Rows per Arrow batch: texts may be megabytes long, and a batch must fit in a task.
ROWS_PER_BATCH = 500


def prepare_text_session(spark: SparkSession) -> None:
    """UTC, a checkpoint folder, and Arrow batches small enough for long texts."""
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
