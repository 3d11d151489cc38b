"""Streaming jobs run to the end of their input (trigger ``availableNow``).

Each job streams its source from ``base``, writes its table and checkpoint
under a fresh folder in the session's shared folder, waits for the input to
be consumed and returns the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelake.plans.inputs import tables
from venuelake.session import scratch_path
from venuelake.streaming import changes as stream_changes
from venuelake.streaming import counts, ingest, reminders
from venuelake.streaming.io import stream_table


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def record_page_views_stream(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "page_views_stream")
    _run(ingest.record_page_views_stream(stream_table(spark, base, "page_view_requests"),
                                         f"{root}/table", f"{root}/checkpoint"))
    return ingest.page_views_table(spark, f"{root}/table")


def page_view_dedup_watermark_stream(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "page_views_watermarked")
    _run(ingest.page_view_dedup_watermark_stream(
        stream_table(spark, base, "page_view_requests"), f"{root}/table", f"{root}/checkpoint"))
    return ingest.watermarked_page_views(spark, f"{root}/table")


def api_log_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "api_log_stream")
    _run(ingest.api_log_ingest_stream(stream_table(spark, base, "api_requests"),
                                      f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").select(
        "request_id", "ts", "day", "service", "method", "endpoint", "status", "duration_ms")


def venue_views_hourly_stream(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "hourly_views_stream")
    _run(counts.venue_views_hourly_stream(stream_table(spark, base, "page_view_requests"),
                                          tables(spark, base).venues, root,
                                          f"{root}/checkpoint"))
    return counts.hourly_views_table(spark, root)


def api_error_alerts_stream(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "error_alerts_stream")
    _run(counts.api_error_alerts_stream(stream_table(spark, base, "api_requests"),
                                        f"{root}/table", f"{root}/checkpoint"))
    return counts.error_alerts(spark, f"{root}/table")


def live_popular_venues_stream(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "live_popular_stream")
    _run(counts.live_popular_venues_stream(stream_table(spark, base, "page_view_requests"),
                                           tables(spark, base).venues, root,
                                           f"{root}/checkpoint"))
    return counts.served_top_list(spark, root)


def session_windows_stream(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "sessions_stream")
    _run(counts.session_windows_stream(stream_table(spark, base, "page_view_requests"),
                                       root, f"{root}/checkpoint"))
    return counts.sessions_table(spark, root)


def register_users_stream(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "users_stream")
    users = tables(spark, base).users
    _run(stream_changes.register_users_stream(stream_table(spark, base, "registrations"),
                                              users, root, f"{root}/checkpoint"))
    return stream_changes.users_table(spark, users, root)


def venue_changes_stream(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "venues_stream")
    t = tables(spark, base)
    _run(stream_changes.venue_changes_stream(stream_table(spark, base, "venue_changes"),
                                             t.venues, t.users, root, f"{root}/checkpoint"))
    return stream_changes.catalogue_table(spark, t.venues, root)


def unanswered_bookings_stream(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "unanswered_stream")
    t = tables(spark, base)
    _run(reminders.unanswered_bookings_stream(stream_table(spark, base, "booking_status_changes"), t.bookings, t.venues,
                                              root, f"{root}/checkpoint"))
    return reminders.reminders_table(spark, root)
