"""Jobs that write tables: reruns add nothing, inputs stay, rejected requests are kept apart."""

import random

from pyspark.sql import functions as F

from tests.tables import make, page_views, ts
from venuelake.operators import learning
from venuelake.plans import changes, publish, reports


def test_page_views_are_appended_once(spark, small_dir, tmp_path):
    path = str(tmp_path / "views")
    first = reports.record_page_views(spark, small_dir, path).count()
    posts = spark.read.parquet(f"{small_dir}/page_view_requests.parquet")
    assert first == posts.select("request_id").distinct().count()
    assert reports.record_page_views(spark, small_dir, path).count() == first


def feed(spark, folder):
    """Four catalogue requests: a create, its repeat, an owner's patch and a stranger's."""
    at = ts("2026-01-02")
    make(spark, "users", [{"user_id": 1}, {"user_id": 2}]).write.parquet(f"{folder}/users.parquet")
    make(spark, "venues", [{"venue_id": 5, "owner_id": 1, "name": "Loft"}]).write.parquet(f"{folder}/venues.parquet")
    make(spark, "venue_changes", [
        {"request_id": 1, "action": "create", "venue_id": 6, "caller_id": 2, "name": "Barn", "received_at": at},
        {"request_id": 2, "action": "create", "venue_id": 6, "caller_id": 2, "name": "Hall", "received_at": at},
        {"request_id": 3, "action": "update", "venue_id": 5, "caller_id": 1, "city": "Oslo", "received_at": at},
        {"request_id": 4, "action": "update", "venue_id": 5, "caller_id": 2, "city": "Rome", "received_at": at},
    ]).write.parquet(f"{folder}/venue_changes.parquet")
    return str(folder)


def test_catalogue_snapshots_and_quarantine(spark, tmp_path):
    base, out = feed(spark, tmp_path / "in"), str(tmp_path / "out")
    changes.create_venues(spark, base, f"{out}/created")
    changes.update_venues(spark, base, f"{out}/updated")
    changes.venue_change_outcomes(spark, base, f"{out}/audit")
    names = {r.venue_id: r.name for r in spark.read.parquet(f"{out}/created").collect()}
    assert names == {5: "Loft", 6: "Barn"}
    assert [(r.venue_id, r.city) for r in spark.read.parquet(f"{out}/updated").collect()] == [(5, "Oslo")]
    held = spark.read.parquet(f"{out}/audit/quarantine").collect()
    assert {(r.request_id, r.reason, r.name, r.city) for r in held} == {
        (2, "repeated", "Hall", None), (4, "not_owner", None, "Rome")}
    assert spark.read.parquet(f"{base}/venues.parquet").count() == 1


def test_history_can_be_published_again(spark, tmp_path):
    base, root = feed(spark, tmp_path / "in"), str(tmp_path / "history")
    first = sorted(changes.venue_history(spark, base, root).collect(), key=str)
    changes.venue_history(spark, base, root)
    assert sorted(publish.published_table(spark, root, "venue_history").collect(), key=str) == first
    assert len(first) == 3


def test_viewers_without_a_venue_get_popular_ones(spark):
    venues = make(spark, "venues", [{"venue_id": v} for v in (1, 2, 3)])
    seen = [(1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (3, 3)]
    views = page_views(spark, [{"view_id": i, "page": f"/venues/{v}", "user_id": u} for i, (u, v) in enumerate(seen)]
                       + [{"view_id": 90, "page": "/about", "user_id": 9}])
    recs = learning.venue_recommendations(venues, views, make(spark, "bookings", []), k=2)
    rows = recs.where(F.col("user_id") == 9).orderBy("rank").collect()
    assert [(r.rank, r.venue_id, r.score) for r in rows] == [(1, 1, 0.5), (2, 2, 2 / 6)]
