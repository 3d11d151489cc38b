"""Publishing jobs: the nightly dashboard refresh and page-view partition rebuilds."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelake.functions.time import utc_day
from venuelake.operators import first_visits, ingest, stats
from venuelake.plans.inputs import tables
from venuelake.session import scratch_path
from venuelake.sources.tables import PAGE_VIEWS

# Day range of the scheduled page-view rebuild.
REBUILD_START = dt.date(2026, 3, 1)
REBUILD_END = dt.date(2026, 3, 31)


def publish(spark: SparkSession, root: str, results: dict[str, DataFrame],
            run: str | None = None) -> dict[str, DataFrame]:
    """Write each table to a folder of this run and return them read back.

    The run's manifest, written last, is what readers follow, so they see either the
    previous run or this one, never a half-written table.
    """
    run = run or uuid.uuid4().hex
    paths = {name: f"{root}/{name}/run={run}" for name in results}
    for name, df in results.items():
        df.write.parquet(paths[name])
    manifest = spark.createDataFrame(
        [(time.time_ns(), name, path) for name, path in paths.items()],
        "published_ns long, table_name string, path string")
    manifest.coalesce(1).write.json(f"{root}/_manifests/run={run}")
    return {name: spark.read.schema(df.schema).parquet(paths[name]) for name, df in results.items()}


def _by_day(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The table at ``path``, partitioned by ``day``; made if there is none yet."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_page_views(spark: SparkSession, requests: DataFrame, path: str, repeat_days: int = 1) -> DataFrame:
    """Append the views of ``requests`` that the table at ``path`` lacks and return the whole table.

    The table is partitioned by ``day``.  A stored view keeps its time, whatever copies follow.  Copies
    of a request lie at most ``repeat_days`` apart, so only ids of the days around the posts are read.
    """
    schema = T.StructType([*PAGE_VIEWS.fields, T.StructField("day", T.DateType())])
    stored = _by_day(spark, schema, path)
    views = ingest.record_page_views(requests).withColumn("day", utc_day("ts"))
    if stored.inputFiles():
        first, last = requests.agg(F.min(utc_day("received_at")), F.max(utc_day("received_at"))).first()
        near = F.col("day").between(F.date_sub(F.lit(first), repeat_days), F.date_add(F.lit(last), repeat_days))
        known = stored.where(near).select(F.col("view_id").alias("stored_id"))
        views = views.join(known, F.col("view_id").eqNullSafe(F.col("stored_id")), "left_anti")
    views.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _replace_days(rows: DataFrame, first: dt.date, last: dt.date, path: str) -> None:
    """Replace the days from ``first`` to ``last`` of a table; a row without a venue marks each day."""
    days = rows.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    (rows.unionByName(days, allowMissingColumns=True).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def last_counted_day(spark: SparkSession, root: str) -> dt.date | None:
    """The last day that :func:`update_view_counts` has counted under ``root``."""
    return _by_day(spark, first_visits.COUNTS, f"{root}/daily_counts").agg(F.max("day")).first()[0]


def update_view_counts(spark: SparkSession, page_views: DataFrame, root: str,
                       start_day: dt.date | None = None) -> DataFrame:
    """Bring the daily view counts under ``root`` up to date and return the totals of all days.

    Of ``page_views``, partitioned by ``day``, only the last day counted before and later ones are
    read.  After a rebuild of earlier days, pass the first of them as ``start_day``.
    """
    visits_path, counts_path = f"{root}/first_visits", f"{root}/daily_counts"
    known = _by_day(spark, first_visits.VISITS, visits_path).where("venue_id is not null")
    counted = last_counted_day(spark, root)
    start = min((d for d in (start_day, counted) if d), default=None)
    day = F.col("day")
    new = page_views if start is None else page_views.where(day >= F.lit(start))
    first, last = new.agg(F.min("day"), F.max("day")).first()
    if last is not None:
        first, last = start or first, max(last, counted or last)
        _replace_days(first_visits.first_visits(new, known.where(day < F.lit(first))), first, last, visits_path)
        visits = spark.read.schema(first_visits.VISITS).parquet(visits_path).where(day >= F.lit(first))
        _replace_days(first_visits.daily_counts(new, visits.where("venue_id is not null")), first, last, counts_path)
    counts = spark.read.schema(first_visits.COUNTS).parquet(counts_path)
    return first_visits.total_counts(counts.where("venue_id is not null"))


def refresh_dashboard_tables(spark: SparkSession, base: str,
                             root: str | None = None) -> DataFrame:
    """Ingest new page views, then publish the four dashboard tables from that one snapshot.

    A later run with the same ``root`` reads the posts received since the last day it
    has, and views of no earlier day.  Returns the published platform totals.
    """
    t = tables(spark, base)
    root = root or scratch_path(spark, "dashboards")
    posts, counts_path = t.page_view_requests, f"{root}/view_counts"
    done = last_counted_day(spark, counts_path)
    if done is not None:
        midnight = dt.datetime.combine(done, dt.time(), dt.timezone.utc)
        posts = posts.where(F.col("received_at") >= F.lit(midnight))
    views = append_page_views(spark, posts, f"{root}/page_views")
    totals = update_view_counts(spark, views, counts_path).checkpoint()
    site = totals.where(F.col("venue_id") == first_visits.SITE).drop("venue_id")
    no_views = spark.createDataFrame([(0, 0, 0)], site.schema)
    bookings, reviews = t.bookings, t.reviews
    per_venue = stats.stats_of_venues(t.venues, totals, bookings, reviews).checkpoint()
    owned = stats.lowest_venue_per_owner(t.venues.select("owner_id", "venue_id"))
    results = {
        "venue_stats": per_venue,
        "owner_dashboard": stats.dashboards_of_owners(t.users, owned, per_venue),
        "platform_stats": stats.platform_totals(t.users, t.venues, site.unionByName(no_views), bookings, reviews),
        "popular_venues": stats.most_viewed(t.venues.select("venue_id", "name").join(per_venue, "venue_id"), limit=6),
    }
    return publish(spark, root, results)["platform_stats"]


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest published version of table ``name`` under ``root``."""
    manifests = spark.read.json(f"{root}/_manifests")
    latest = (manifests.where(F.col("table_name") == name)
              .orderBy(F.desc("published_ns")).select("path").limit(1).first())
    if latest is None:
        raise FileNotFoundError(f"no published {name} under {root}")
    return spark.read.parquet(latest[0])


def rebuild_page_views_range(spark: SparkSession, base: str, path: str | None = None,
                             start_day: dt.date = REBUILD_START,
                             end_day: dt.date = REBUILD_END) -> DataFrame:
    """Rebuild the day partitions [start_day, end_day] of the page_views table.

    Every day of the range is replaced (dynamic partition overwrite) and no
    other, so a rerun after a failure converges to the same table.  Each day
    also gets a row without a ``view_id``, so that a day that has lost all its
    views is overwritten too; readers pass over it.  Returns the range's views.
    """
    target = path or scratch_path(spark, "page_views_by_day")
    views = ingest.page_views_in_days(
        ingest.record_page_views(tables(spark, base).page_view_requests), start_day, end_day)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start_day), F.lit(end_day))).alias("day"))
    (views.unionByName(days, allowMissingColumns=True).repartitionByRange("day", "view_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(target))
    day = F.col("day")
    return (spark.read.parquet(target).where("view_id is not null")
            .where((day >= F.lit(start_day)) & (day <= F.lit(end_day)))
            .select("view_id", "ts", "day", "page", "user_id", "session_id"))
