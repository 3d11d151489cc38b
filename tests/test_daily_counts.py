"""Daily view counts: a nightly run reads new days only and equals a full recount."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.tables import make, page_views
from venuelake.functions.time import utc_day
from venuelake.operators import stats
from venuelake.operators.first_visits import SITE
from venuelake.plans import publish

START = dt.datetime(2026, 5, 1)


def some_views(spark, seed, days, n=300):
    rng = random.Random(seed)
    rows = [{"view_id": seed * 1000 + i, "ts": START + dt.timedelta(days=rng.choice(days), hours=rng.randrange(24)),
             "page": rng.choice(["/venues/1", "/venues/1", "/venues/2", "/venues/03", "/about"]),
             "user_id": rng.choice([None, *range(12)]), "session_id": rng.choice([None, "", "1", *"abcdefgh"])}
            for i in range(n)]
    return page_views(spark, rows).withColumn("day", utc_day("ts"))


def counted(df):
    return {r.venue_id: (r.view_count, r.unique_users, r.unique_sessions) for r in df.collect()}


def recount(views):
    site = views.agg(F.count(F.lit(1)), F.count_distinct("user_id"), F.count_distinct("session_id")).first()
    return counted(stats.view_facts(views)) | {SITE: tuple(site)}


def test_new_days_add_up_to_a_full_recount(spark, tmp_path):
    root = str(tmp_path)
    early, late = some_views(spark, 1, [0, 1, 2]), some_views(spark, 2, [2, 3, 6])
    assert counted(publish.update_view_counts(spark, early, root)) == recount(early)
    both = early.unionByName(late)
    # Views of days before the last one counted aren't looked at again, so they may be missing.
    unread = both.where(F.col("day") >= F.lit(dt.date(2026, 5, 3)))
    assert counted(publish.update_view_counts(spark, unread, root)) == recount(both)
    assert counted(publish.update_view_counts(spark, both, root)) == recount(both)


def test_rebuilt_days_are_counted_again(spark, tmp_path):
    root = str(tmp_path)
    publish.update_view_counts(spark, some_views(spark, 1, [0, 1, 2, 3]), root)
    rebuilt = some_views(spark, 1, [0, 1, 2, 3]).where("day <> '2026-05-02' and user_id is not null")
    got = publish.update_view_counts(spark, rebuilt, root, start_day=dt.date(2026, 5, 1))
    assert counted(got) == recount(rebuilt)


def test_without_views(spark, tmp_path):
    assert counted(publish.update_view_counts(spark, some_views(spark, 1, [0], n=0), str(tmp_path))) == {}


@pytest.fixture
def tables_of_two_nights(spark, tmp_path):
    """Made-up posts: request 2 is delivered again after midnight, and user 7 returns."""
    folder = tmp_path / "in"
    make(spark, "users", [{"user_id": 7, "role": "owner"}]).write.parquet(f"{folder}/users.parquet")
    make(spark, "venues", [{"venue_id": 1, "owner_id": 7, "name": "Loft"}]).write.parquet(f"{folder}/venues.parquet")
    for name in ("bookings", "reviews"):
        make(spark, name, []).write.parquet(f"{folder}/{name}.parquet")

    def post(i, hour):
        return {"request_id": i, "received_at": START + dt.timedelta(hours=hour),
                "body": '{"page": "/venues/1", "user_id": 7, "session_id": "s%d"}' % i}

    nights = [[post(1, 9), post(2, 23)], [post(2, 24), post(3, 30)]]
    return str(folder), [make(spark, "page_view_requests", n) for n in nights]


def test_nightly_refresh(spark, tmp_path, tables_of_two_nights):
    base, nights = tables_of_two_nights
    for night, expected in zip(nights, [(2, 1, 2), (3, 1, 3)]):
        night.write.mode("append").parquet(f"{base}/page_view_requests.parquet")
        totals = publish.refresh_dashboard_tables(spark, base, str(tmp_path / "out")).first()
        assert (totals.view_count, totals.unique_users, totals.unique_sessions) == expected
        for name in ("venue_stats", "owner_dashboard"):
            row = publish.published_table(spark, str(tmp_path / "out"), name).first()
            assert (row.view_count, row.unique_users, row.unique_sessions) == expected
