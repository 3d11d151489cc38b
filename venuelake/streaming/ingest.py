"""Streaming ingestion: page-view posts and the API request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuelake.functions.time import utc_day
from venuelake.operators.ingest import parse_page_view_requests
from venuelake.operators.traffic import endpoint_label
from venuelake.sources.tables import PAGE_VIEWS
from venuelake.streaming.io import latest_per_key, read_batches, write_batch

# Files that one micro-batch of the request log writes for a day, at most.
FILES_PER_DAY = 4


def page_view_rows(requests: DataFrame) -> DataFrame:
    """Per request id, the earliest received_at and that post's fields."""
    parsed = parse_page_view_requests(requests.select("request_id", "received_at", "body"))
    earliest = F.min_by(F.struct("page", "user_id", "session_id"), F.col("received_at"))
    return (parsed.groupBy(F.col("request_id").alias("view_id"))
            .agg(F.min("received_at").alias("ts"), earliest.alias("_v"))
            .select("view_id", "ts", "_v.page", "_v.user_id", "_v.session_id"))


def page_view_updates(requests: DataFrame) -> DataFrame:
    """:func:`page_view_rows` of a stream.

    Exact for any arrival order: a copy that arrives later with an earlier
    time replaces the stored fields.  The state holds one entry per request id.
    """
    return page_view_rows(requests)


def record_page_views_stream(requests: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None,
                             dedup_within: str | None = None) -> StreamingQuery:
    """Continuously maintain the page_views table at ``table_path``.

    Each micro-batch writes the request ids it changed, and batches are merged
    as they add up; :func:`page_views_table` reads the current row per id.  With
    ``dedup_within`` (for example "1 hour") the job keeps bounded state
    instead, see :func:`page_view_dedup_watermark_stream`.
    """
    if dedup_within is not None:
        return page_view_dedup_watermark_stream(requests, table_path, checkpoint,
                                                delay=dedup_within, trigger=trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id, keys=["view_id"])

    return (page_view_updates(requests).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(**(trigger or {"availableNow": True})).start())


def page_views_table(spark: SparkSession, table_path: str,
                     buckets: list[int] | None = None,
                     columns: Sequence[str] = PAGE_VIEWS.names,
                     before: int | None = None) -> DataFrame:
    """The page_views table maintained by :func:`record_page_views_stream`.

    With ``buckets``, the table is a bucketed changelog and only those
    buckets are read.  ``columns`` start with view_id; no others are read.  With
    ``before``, the newest batch, the table is given as it was before that batch.
    """
    if buckets is None:
        rows = read_batches(spark, table_path, PAGE_VIEWS, before=before)
    else:
        rows = (read_batches(spark, table_path, PAGE_VIEWS, bucketed=True, before=before)
                .where(F.col("bucket").isin(buckets)))
    return latest_per_key(rows.select(*columns, "batch"), ["view_id"])


def page_view_dedup_watermark_stream(requests: DataFrame, table_path: str, checkpoint: str,
                                     delay: str = "1 hour",
                                     trigger: dict | None = None) -> StreamingQuery:
    """Ingest page views without streaming state: every new request id is kept, however
    late it arrives, and repeats within ``delay`` (by received_at) are dropped.

    The table itself remembers the ids.  A micro-batch reads only those of the days
    within ``delay`` of its own times; a repeat further away is written again.
    """
    span = F.expr(f"INTERVAL {delay}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        views = page_view_rows(batch).withColumn("day", utc_day("ts")).persist()
        near = views.select(F.explode(F.sequence(
            utc_day(F.col("ts") - span), utc_day(F.col("ts") + span))).alias("day")).distinct()
        days = [r.day for r in near.collect()]
        known = (read_batches(spark, table_path, PAGE_VIEWS, partition="day date")
                 .where(F.col("day").isin(days) & (F.col("batch") != batch_id)).select("view_id"))
        write_batch(views.join(known, "view_id", "left_anti"), table_path, batch_id, partition="day")
        views.unpersist()

    return (requests.select("request_id", "received_at", "body").writeStream
            .option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(**(trigger or {"availableNow": True})).start())


def watermarked_page_views(spark: SparkSession, table_path: str) -> DataFrame:
    """The table written by :func:`page_view_dedup_watermark_stream`."""
    return read_batches(spark, table_path, PAGE_VIEWS, partition="day date").select(*PAGE_VIEWS.names)


def api_log_ingest_stream(api_requests: DataFrame, table_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Stream the request log into a labelled table partitioned by day, one row per request id.

    Copies of a log line are identical, so the first one seen is kept; the
    file sink's commit log makes each batch's files visible exactly once.
    A day's rows are gathered in ``FILES_PER_DAY`` tasks before they are written,
    so that a batch over many days does not leave a file for each task and day.
    """
    labelled = (api_requests.dropDuplicates(["request_id"])
                .select("request_id", "ts", utc_day("ts").alias("day"), "service", "method",
                        endpoint_label(F.col("service"), F.col("method"), F.col("uri"))
                        .alias("endpoint"), "status", "duration_ms"))
    by_day = labelled.repartition("day", F.pmod(F.xxhash64("request_id"), F.lit(FILES_PER_DAY)))
    return (by_day.writeStream.format("parquet").outputMode("append")
            .partitionBy("day").option("checkpointLocation", checkpoint)
            .option("path", table_path)
            .trigger(**(trigger or {"availableNow": True})).start())
