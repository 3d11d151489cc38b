"""Sketches, samples, similarity, graphs and learned outputs, checked against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from venuelake.operators import graph, ingest, learning
from venuelake.sources.tables import read_table


@pytest.fixture(scope="module")
def mid(spark, mid_dir):
    venues = read_table(spark, mid_dir, "venues")
    requests = read_table(spark, mid_dir, "page_view_requests")
    views = ingest.record_page_views(requests).cache()
    return venues, requests, views


def _shingle_sets(rows):
    out = {}
    for r in rows:
        words = f"{r.name} {r.description}".lower().split()
        out[r.venue_id] = ({" ".join(words)} if len(words) < 3
                           else {" ".join(words[i:i + 3]) for i in range(len(words) - 2)})
    return out


def test_identity_graph_against_union_find(spark, mid):
    venues, requests, views = mid
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in views.select("user_id", "session_id").collect():
        sid = r.session_id if r.session_id else None
        if sid is None:
            continue
        s = ("session", sid)
        parent.setdefault(s, s)
        if r.user_id is not None:
            u = ("user", str(r.user_id))
            parent.setdefault(u, u)
            parent[find(u)] = find(s)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        users = [int(n[1]) for n in nodes if n[0] == "user"]
        for n in nodes:
            expected[n] = (min(users) if users else None, len(nodes))
    got = {(r.node_type, r.node): (r.identity_id, r.component_size)
           for r in graph.visitor_identity_graph(views).collect()}
    assert got == expected


def test_recommendations_are_unseen(spark, small_dir):
    venues = read_table(spark, small_dir, "venues")
    bookings = read_table(spark, small_dir, "bookings")
    views = ingest.record_page_views(read_table(spark, small_dir, "page_view_requests"))
    recs = learning.venue_recommendations(venues, views, bookings, k=10, max_iter=5).cache()
    seen = learning.interaction_strength(venues, views, bookings)
    assert recs.join(seen, ["user_id", "venue_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r"))
    assert per_user.where("n > 10 or r <> n").count() == 0
    assert recs.join(venues, "venue_id", "left_anti").count() == 0


def test_forecast_one_row_per_city(spark, small_dir):
    venues = read_table(spark, small_dir, "venues")
    bookings = read_table(spark, small_dir, "bookings")
    views = ingest.record_page_views(read_table(spark, small_dir, "page_view_requests"))
    out = learning.demand_forecast_by_city(venues, views, bookings).collect()
    keys = [r.city_key for r in out]
    assert len(keys) == len(set(keys))
    assert all(r.forecast_bookings >= 0 for r in out)


def test_recommendations_recover_held_out_bookings(spark, mid_dir):
    """Hide each repeat customer's last booking; the unseen ones should be recovered
    at least as often as ten random venues would."""
    from pyspark.sql import Window
    venues = read_table(spark, mid_dir, "venues")
    bookings = read_table(spark, mid_dir, "bookings")
    views = ingest.record_page_views(read_table(spark, mid_dir, "page_view_requests"))
    last = Window.partitionBy("user_id").orderBy(F.desc("created_at"), F.desc("booking_id"))
    ranked = (bookings.withColumn("_rn", F.row_number().over(last))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("user_id"))))
    held = ranked.where("_rn = 1 and _n >= 2").select("user_id", "venue_id", "created_at")
    train_bookings = ranked.where("not (_rn = 1 and _n >= 2)").drop("_rn", "_n")
    cut = held.select("user_id", F.col("created_at").alias("_cut"))
    train_views = (views.join(cut, "user_id", "left")
                   .where(F.col("_cut").isNull() | (F.col("ts") < F.col("_cut"))).drop("_cut"))
    recs = learning.venue_recommendations(venues, train_views, train_bookings)
    seen = learning.interaction_strength(venues, train_views, train_bookings)
    targets = held.join(seen, ["user_id", "venue_id"], "left_anti").join(
        venues.select("venue_id"), "venue_id", "left_semi").cache()
    n = targets.count()
    hits = targets.join(recs, ["user_id", "venue_id"], "left_semi").count()
    assert n > 100
    assert hits / n >= 10 / venues.count()


def test_forecast_beats_last_month_on_held_out_months(spark, mid_dir):
    """Forecast each of four months from the history before it; over those months the
    trend's mean absolute error is below that of repeating last month's bookings."""
    import datetime as dt
    from venuelake.functions.text import city_key
    venues = read_table(spark, mid_dir, "venues")
    bookings = read_table(spark, mid_dir, "bookings")
    views = ingest.record_page_views(read_table(spark, mid_dir, "page_view_requests")).cache()
    cities = venues.select("venue_id", city_key(F.col("city")).alias("city_key"))
    actual = (bookings.join(cities, "venue_id")
              .groupBy("city_key", F.trunc(F.to_date("created_at"), "month").alias("forecast_month"))
              .agg(F.count(F.lit(1)).alias("actual")))
    trend_err = naive_err = 0.0
    for month in ("2026-03-01", "2026-04-01", "2026-05-01", "2026-06-01"):
        before = F.lit(month).cast("timestamp")
        f = learning.demand_forecast_by_city(
            venues, views.where(F.col("ts") < before), bookings.where(F.col("created_at") < before),
            forecast_month=dt.date.fromisoformat(month))
        row = (f.join(actual, ["city_key", "forecast_month"], "left").fillna(0, ["actual"])
               .agg(F.sum(F.abs(F.col("forecast_bookings") - F.col("actual"))),
                    F.sum(F.abs(F.col("last_month_bookings") - F.col("actual")))).first())
        trend_err += row[0]
        naive_err += row[1]
    assert trend_err < naive_err
