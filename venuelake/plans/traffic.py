"""Request-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelake.operators import traffic
from venuelake.plans.inputs import tables
from venuelake.session import scratch_path


def label_api_requests(spark: SparkSession, base: str) -> DataFrame:
    return traffic.label_api_requests(tables(spark, base).api_requests)


def endpoint_traffic(spark: SparkSession, base: str) -> DataFrame:
    return traffic.endpoint_traffic(tables(spark, base).api_requests)


def social_signin_summary(spark: SparkSession, base: str) -> DataFrame:
    return traffic.social_signin_summary(tables(spark, base).api_requests)


def api_latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return traffic.api_latency_percentiles(tables(spark, base).api_requests)


def api_error_rate_hourly(spark: SparkSession, base: str) -> DataFrame:
    return traffic.api_error_rate_hourly(tables(spark, base).api_requests)


def user_api_activity(spark: SparkSession, base: str) -> DataFrame:
    return traffic.user_api_activity(tables(spark, base).api_requests)


def write_request_log(log: DataFrame, path: str) -> None:
    """Write the labelled log partitioned by day, replacing the whole table.

    Rows are range-partitioned by (day, request_id) first, so each task writes
    one or two day folders and a very busy day is split over several tasks.
    """
    (log.repartitionByRange("day", "request_id")
     .write.mode("overwrite").partitionBy("day").parquet(path))


def ingest_api_requests(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Load the request log into a labelled, deduplicated table partitioned by day."""
    target = path or scratch_path(spark, "api_requests_log")
    write_request_log(traffic.labelled_request_log(tables(spark, base).api_requests), target)
    return spark.read.parquet(target).select(
        "request_id", "ts", "day", "service", "method", "endpoint", "status", "duration_ms")
