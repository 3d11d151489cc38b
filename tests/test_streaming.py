"""Streaming jobs end where their batch counterparts do, also across a restart."""

import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from venuelake.operators import changes, ingest, stats, traffic
from venuelake.plans import streams
from venuelake.sources.tables import read_table
from venuelake.streaming import ingest as stream_ingest
from venuelake.streaming.io import stream_table


def same(a, b):
    assert a.columns == b.columns, (a.columns, b.columns)
    left = sorted(map(repr, a.collect()))
    right = sorted(map(repr, b.collect()))
    assert len(left) == len(right)
    assert left == right


@pytest.fixture(scope="module")
def page_views(spark, small_dir):
    return ingest.record_page_views(read_table(spark, small_dir, "page_view_requests")).cache()


def test_record_page_views_stream(spark, small_dir, page_views):
    same(streams.record_page_views_stream(spark, small_dir), page_views)


def test_restart_neither_loses_nor_repeats(spark, small_dir, page_views):
    """Feed the posts as several files, stop after the first ones, restart, and compare."""
    requests = read_table(spark, small_dir, "page_view_requests")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = requests.withColumn("_part", F.pmod(F.col("request_id"), F.lit(4)))
    part_files = []
    for i in range(4):
        target = os.path.join(folder, f"stage-{i}")
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(target)
        part_files.append([os.path.join(target, f) for f in os.listdir(target)
                           if f.endswith(".parquet")][0])
    source = os.path.join(folder, "source")
    os.makedirs(source)
    table = os.path.join(folder, "table")
    checkpoint = os.path.join(folder, "checkpoint")

    def run():
        src = stream_table(spark, source, "page_view_requests", max_files_per_trigger=1,
                           pattern="*.parquet")
        q = stream_ingest.record_page_views_stream(src, table, checkpoint)
        q.awaitTermination()

    for i, f in enumerate(part_files[:2]):
        os.link(f, os.path.join(source, f"part-{i}.parquet"))
        time.sleep(0.05)
    run()
    first = stream_ingest.page_views_table(spark, table).count()
    for i, f in enumerate(part_files[2:], start=2):
        os.link(f, os.path.join(source, f"part-{i}.parquet"))
        time.sleep(0.05)
    run()
    run()  # a restart with nothing new changes nothing
    assert 0 < first < page_views.count()
    same(stream_ingest.page_views_table(spark, table), page_views)


def test_api_log_ingest_stream(spark, small_dir):
    batch = traffic.labelled_request_log(read_table(spark, small_dir, "api_requests"))
    same(streams.api_log_ingest_stream(spark, small_dir), batch)


def test_venue_views_hourly_stream(spark, small_dir, page_views):
    venues = read_table(spark, small_dir, "venues")
    expected = (stats.credited_views(page_views, venues)
                .groupBy("venue_id", F.date_trunc("hour", "ts").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("views")))
    same(streams.venue_views_hourly_stream(spark, small_dir), expected)


def test_api_error_alerts_stream(spark, small_dir):
    log = read_table(spark, small_dir, "api_requests").dropDuplicates(["request_id"])
    windows = (log.groupBy(F.window("ts", "5 minutes").start.alias("window_start"), "service")
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.count_if(F.col("status").between(500, 599)).alias("server_errors"))
               .withColumn("error_rate", (F.col("server_errors") / F.col("requests")).cast("double"))
               .where((F.col("requests") >= 20) & (F.col("error_rate") > 0.05)))
    same(streams.api_error_alerts_stream(spark, small_dir), windows)


def test_live_popular_venues_stream(spark, small_dir, page_views):
    venues = read_table(spark, small_dir, "venues")
    same(streams.live_popular_venues_stream(spark, small_dir),
         stats.popular_venues(venues, page_views, 6))


def test_register_users_stream(spark, small_dir):
    users = read_table(spark, small_dir, "users")
    regs = read_table(spark, small_dir, "registrations")
    same(streams.register_users_stream(spark, small_dir), changes.register_users(users, regs))


def test_venue_changes_stream_is_sequential(spark, small_dir):
    """Brute force: apply every request one by one in request order with plain Python."""
    venues = read_table(spark, small_dir, "venues")
    users = {r.user_id for r in read_table(spark, small_dir, "users").select("user_id").collect()}
    feed = read_table(spark, small_dir, "venue_changes").orderBy("received_at", "request_id")
    catalogue = {r.venue_id: r.asDict() for r in venues.collect()}
    fields = ["name", "city", "category", "capacity", "price_per_hour", "description"]

    def blank(v):
        return v is None or (isinstance(v, str) and v.strip() == "")

    for req in feed.collect():
        if req.action == "create":
            if (req.caller_id is not None and req.caller_id in users and not blank(req.name)
                    and req.venue_id not in catalogue):
                catalogue[req.venue_id] = {
                    "venue_id": req.venue_id, "owner_id": req.caller_id, "address": None,
                    "is_featured": False, "amenities": [], "created_at": req.received_at,
                    "updated_at": req.received_at, **{f: req[f] for f in fields}}
        elif req.action == "update":
            cur = catalogue.get(req.venue_id)
            if cur is None or req.caller_id is None or req.caller_id != cur["owner_id"]:
                continue
            for f in fields:
                value = None if f == "name" and blank(req.name) else req[f]
                if value is not None:
                    cur[f] = value
            cur["updated_at"] = max(cur["updated_at"], req.received_at)
    got = {r.venue_id: r.asDict() for r in streams.venue_changes_stream(spark, small_dir).collect()}
    assert got.keys() == catalogue.keys()
    for vid, row in catalogue.items():
        assert {k: got[vid][k] for k in row} == row, vid


def _feed_in_parts(spark, table, order_col, parts, folder):
    """Write ``table`` as ``parts`` files of consecutive ``order_col`` ranges, oldest first."""
    ranked = table.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    source = os.path.join(folder, "source")
    os.makedirs(source)
    for i in range(1, parts + 1):
        target = os.path.join(folder, f"stage-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(target)
        name = [f for f in os.listdir(target) if f.endswith(".parquet")][0]
        os.link(os.path.join(target, name), os.path.join(source, f"part-{i}.parquet"))
        time.sleep(0.05)
    return source


def test_register_users_stream_in_batches(spark, small_dir):
    from venuelake.streaming import changes as stream_changes
    users = read_table(spark, small_dir, "users")
    regs = read_table(spark, small_dir, "registrations")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = _feed_in_parts(spark, regs, "request_id", 4, folder)
    root = os.path.join(folder, "users")
    for _ in range(2):  # the second run finds nothing new
        src = stream_table(spark, source, "registrations", max_files_per_trigger=1,
                           pattern="*.parquet")
        stream_changes.register_users_stream(src, users, root, os.path.join(folder, "ckpt")) \
            .awaitTermination()
    same(stream_changes.users_table(spark, users, root), changes.register_users(users, regs))


def test_venue_changes_stream_in_batches(spark, small_dir):
    from venuelake.streaming import changes as stream_changes
    venues = read_table(spark, small_dir, "venues")
    users = read_table(spark, small_dir, "users")
    feed = read_table(spark, small_dir, "venue_changes")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = _feed_in_parts(spark, feed, "request_id", 4, folder)
    root = os.path.join(folder, "venues")
    src = stream_table(spark, source, "venue_changes", max_files_per_trigger=1, pattern="*.parquet")
    stream_changes.venue_changes_stream(src, venues, users, root,
                                        os.path.join(folder, "ckpt")).awaitTermination()
    in_batches = stream_changes.catalogue_table(spark, venues, root)
    same(in_batches, streams.venue_changes_stream(spark, small_dir))


def test_bounded_state_mode_keeps_every_request(spark, small_dir, page_views):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = stream_table(spark, small_dir, "page_view_requests")
    stream_ingest.record_page_views_stream(src, os.path.join(folder, "t"), os.path.join(folder, "c"),
                                           dedup_within="1 hour").awaitTermination()
    written = spark.read.parquet(os.path.join(folder, "t"))
    ids = sorted(r.view_id for r in written.select("view_id").distinct().collect())
    assert ids == sorted(r.view_id for r in page_views.select("view_id").collect())
    assert written.count() >= len(ids)


def test_streams_read_a_table_kept_as_a_folder_of_part_files(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = read_table(spark, small_dir, "api_requests")
    log.repartition(3).write.parquet(os.path.join(base, "api_requests.parquet"))
    got = streams.api_log_ingest_stream(spark, base)
    same(got, streams.api_log_ingest_stream(spark, small_dir))
    assert got.count() == log.select("request_id").distinct().count() > 0
