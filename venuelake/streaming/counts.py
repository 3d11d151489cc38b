"""Streaming counts: hourly venue views, error-rate alerts, the live top list, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from venuelake.functions.ids import venue_page_id
from venuelake.functions.time import utc_hour
from venuelake.operators.engagement import visitor_key
from venuelake.operators.ingest import parse_page_view_requests
from venuelake.operators.sessions import sessionized_views
from venuelake.operators.stats import views_with_venue_id
from venuelake.sources.tables import PAGE_VIEWS
from venuelake.streaming.ingest import page_view_updates, page_views_table
from venuelake.streaming.io import (bucket_of, latest_per_key, read_batches, touched_buckets,
                                    write_batch, written_rows)


def _start(df: DataFrame, sink, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(**(trigger or {"availableNow": True})).start())


def _first_seen_views(requests: DataFrame) -> DataFrame:
    """Parsed posts, one per request id (the first seen; copies share body and time order)."""
    parsed = parse_page_view_requests(requests.select("request_id", "received_at", "body"))
    return (parsed.dropDuplicates(["request_id"])
            .select(F.col("request_id").alias("view_id"), F.col("received_at").alias("ts"),
                    "page", "user_id", "session_id"))


HOURLY = T.StructType([T.StructField("venue_id", T.LongType()),
                       T.StructField("hour_start", T.TimestampType()),
                       T.StructField("views", T.LongType())])


def venue_views_hourly_stream(requests: DataFrame, venues: DataFrame, root: str,
                              checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep views per catalogue venue and UTC hour current, late posts in their own hour.

    Each micro-batch updates the page_views table under ``root/views`` (a
    request's time is its earliest copy's, whatever the arrival order),
    bucketed by venue so it rereads only the buckets it touched, and
    recounts every hour of the venues it touched from that table; a venue's
    hourly rows are written whole under the batch id.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Only views naming a venue can count; copies of a post name the same venue.
        keyed = (views_with_venue_id(batch).where(F.col("venue_id").isNotNull())
                 .withColumn("bucket", bucket_of(F.col("venue_id"))))
        write_batch(keyed.drop("venue_id"), f"{root}/views", batch_id, bucketed=True, keys=["view_id", "bucket"])
        views = views_with_venue_id(_views_of_touched(spark, f"{root}/views", batch_id,
                                                      venue_page_id(F.col("page")), ["ts", "page"]))
        counts = (views.join(venues.select("venue_id"), "venue_id", "left_semi")
                  .groupBy("venue_id", utc_hour("ts").alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("views")))
        write_batch(counts, f"{root}/hourly", batch_id, keys=["venue_id"])

    return _start(page_view_updates(requests), sink, checkpoint, trigger)


def hourly_views_table(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly counts: each venue's rows from the latest batch that touched it."""
    rows = read_batches(spark, f"{root}/hourly", HOURLY)
    newest = rows.groupBy("venue_id").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["venue_id", "batch"]).select("venue_id", "hour_start", "views")


def _views_of_touched(spark: SparkSession, path: str, batch_id: int, key: F.Column,
                      columns: list[str]) -> DataFrame:
    """``columns`` of all current views whose ``key`` the newest micro-batch touched.

    The batch's own views are current and touched as they stand.  Only views of earlier batches,
    in the buckets it touched, are compared by id and matched with its keys.
    """
    written = written_rows(spark, path, batch_id, PAGE_VIEWS)
    touched = written.select(key.alias("_key")).distinct()
    replaced = written.select(F.col("view_id").alias("_replaced"))
    earlier = (page_views_table(spark, path, touched_buckets(written), ["view_id", *columns], batch_id)
               .withColumn("_key", key).join(touched, "_key", "left_semi")
               .join(replaced, F.col("view_id").eqNullSafe(F.col("_replaced")), "left_anti"))
    return written.select(*columns).union(earlier.select(*columns))


WINDOWS = T.StructType([T.StructField("window_start", T.TimestampType()),
                        T.StructField("service", T.StringType()),
                        T.StructField("requests", T.LongType()),
                        T.StructField("server_errors", T.LongType()),
                        T.StructField("error_rate", T.DoubleType()),
                        T.StructField("raised", T.BooleanType())])


def api_error_alerts_stream(api_requests: DataFrame, table_path: str, checkpoint: str,
                            min_requests: int = 20, max_rate: float = 0.05,
                            trigger: dict | None = None) -> StreamingQuery:
    """Write an alert row when a service's server error rate passes ``max_rate`` in five minutes.

    Windows count from ``min_requests`` requests.  Late lines can bring a rate down again; a row that
    isn't ``raised`` then takes the place of the alert.
    """
    rows = api_requests.dropDuplicates(["request_id"])
    counts = (rows.groupBy(F.window("ts", "5 minutes").start.alias("window_start"), "service")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count_if(F.col("status").between(500, 599)).alias("server_errors")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rated = (batch.where(F.col("requests") >= min_requests)
                 .withColumn("error_rate", (F.col("server_errors") / F.col("requests")).cast("double"))
                 .withColumn("raised", F.col("error_rate") > max_rate))
        write_batch(rated, table_path, batch_id, keys=["window_start", "service"])

    return _start(counts, sink, checkpoint, trigger)


def error_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts that hold by now."""
    current = latest_per_key(read_batches(spark, table_path, WINDOWS), ["window_start", "service"])
    return (current.where("raised")
            .select("window_start", "service", "requests", "server_errors", "error_rate"))


VIEW_COUNTS = T.StructType([T.StructField("venue_id", T.LongType()),
                            T.StructField("view_count", T.LongType())])


def live_popular_venues_stream(requests: DataFrame, venues: DataFrame, root: str,
                               checkpoint: str, limit: int = 6,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep per-venue view counts and, after each batch, publish the top ``limit`` list.

    The list goes to ``root/top``, where that of the newest batch is the current one.
    """
    views = views_with_venue_id(_first_seen_views(requests)).where(F.col("venue_id").isNotNull())
    counts = views.groupBy("venue_id").agg(F.count(F.lit(1)).alias("view_count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/counts", batch_id, keys=["venue_id"])
        spark = batch.sparkSession
        current = latest_per_key(read_batches(spark, f"{root}/counts", VIEW_COUNTS), ["venue_id"])
        top = _top_from_counts(venues, current, limit)
        write_batch(top, f"{root}/top", batch_id, keys=[])

    return _start(counts, sink, checkpoint, trigger)


def _top_from_counts(venues: DataFrame, counts: DataFrame, limit: int) -> DataFrame:
    totals = (venues.select("venue_id", "name").join(counts, "venue_id", "left")
              .withColumn("view_count", F.coalesce("view_count", F.lit(0).cast("bigint"))))
    top = totals.orderBy(F.desc("view_count"), F.asc("venue_id")).limit(limit)
    order = Window.orderBy(F.desc("view_count"), F.asc("venue_id"))
    return top.select("venue_id", "name", "view_count", F.row_number().over(order).alias("rank"))


TOP = T.StructType([T.StructField("venue_id", T.LongType()), T.StructField("name", T.StringType()),
                    T.StructField("view_count", T.LongType()), T.StructField("rank", T.IntegerType())])


def served_top_list(spark: SparkSession, root: str) -> DataFrame:
    """The most recently published top list."""
    rows = read_batches(spark, f"{root}/top", TOP)
    newest = rows.agg(F.max("batch").alias("batch"))
    return rows.join(newest, "batch").select("venue_id", "name", "view_count", "rank")


SESSIONS = T.StructType([T.StructField("visitor", T.StringType()),
                         T.StructField("start_ts", T.TimestampType()),
                         T.StructField("end_ts", T.TimestampType()),
                         T.StructField("views", T.LongType())])


def session_windows_stream(requests: DataFrame, root: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep visitor sessions (30 minutes of inactivity) current as views stream in.

    Each micro-batch updates the page_views table under ``root/views``
    (bucketed by visitor, so it rereads only the buckets it touched) and
    re-sessionises only the visitors it touched, from all their views so far,
    so a late view can split or merge that visitor's sessions exactly.  The
    visitor's sessions are written whole under the batch id.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.withColumn("bucket", bucket_of(visitor_key()))
        write_batch(keyed, f"{root}/views", batch_id, bucketed=True, keys=["view_id", "bucket"])
        mine = _views_of_touched(spark, f"{root}/views", batch_id, visitor_key(),
                                 ["ts", "user_id", "session_id"])
        sessions = (sessionized_views(mine).groupBy("visitor", "session_no")
                    .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                         F.count(F.lit(1)).alias("views"))
                    .select("visitor", "start_ts", "end_ts", "views"))
        write_batch(sessions, f"{root}/sessions", batch_id, keys=["visitor"])

    return _start(page_view_updates(requests), sink, checkpoint, trigger)


def sessions_table(spark: SparkSession, root: str) -> DataFrame:
    """Current sessions: each visitor's sessions from the latest batch that touched them."""
    rows = read_batches(spark, f"{root}/sessions", SESSIONS)
    newest = F.max("batch").over(Window.partitionBy("visitor"))
    return (rows.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest"))
            .select("visitor", "start_ts", "end_ts", "views"))
