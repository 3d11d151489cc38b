"""Bounds on what a Python worker holds at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = 500
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Have this session send Python at most ``ROWS`` rows at a time, as texts may be long."""
    if not 0 < int(spark.conf.get(SETTING)) <= ROWS:
        spark.conf.set(SETTING, str(ROWS))
