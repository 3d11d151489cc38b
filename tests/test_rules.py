"""Rules with hand-written expected values."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from tests.tables import make, ts
from venuelake.functions.ids import resolve_numeric_id, venue_page_id
from venuelake.functions.urls import query_params
from venuelake.operators.graph import connected_components
from venuelake.operators.ingest import record_page_views
from venuelake.operators.traffic import endpoint_label
from venuelake.plans import publish
from venuelake.sources.tables import SCHEMAS
from venuelake.streaming import ingest as stream_ingest


def values(spark, texts, rule):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.v for r in df.select("i", rule(F.col("t")).alias("v")).orderBy("i").collect()]


def test_a_final_line_break_is_part_of_the_value(spark):
    assert values(spark, ["7", "7\n", "+7"], resolve_numeric_id) == [7, None, 7]
    assert values(spark, ["/venues/12", "/venues/12\n"], venue_page_id) == [12, None]


def test_numeric_ids_beyond_bigint_still_reach_the_venue_route(spark):
    uri = ["/api/venues/99999999999999999999", "/api/venues/abc"]
    label = values(spark, uri, lambda u: endpoint_label(F.lit("main"), F.lit("GET"), u))
    assert label == ["venues.get", "not_found"]


def test_page_view_bodies(spark):
    # Bodies made up for this test.
    cases = {'{"page": 1e2}': ("1e2", None), '{"page": 12.0}': ("12.0", None), '{"page": 1.50}': ("1.50", None),
             '{"page": "/a", "x": {"k": 1, "k": 2}, "user_id": 5}': ("/a", 5),
             '{"page": "/a"} ': ("", None), '{"page": "/a", "user_id": "12\\n"}': ("/a", None)}
    rows = [{"request_id": i, "received_at": ts("2026-01-01"), "body": b} for i, b in enumerate(cases)]
    got = record_page_views(make(spark, "page_view_requests", rows)).orderBy("view_id").collect()
    assert [(r.page, r.user_id) for r in got] == list(cases.values())


def test_query_values_keep_plus_signs_outside_forms(spark):
    pairs = values(spark, ["a=x+y&b=%C3%A9&c=100%"], lambda q: query_params(q, form=False))[0]
    assert [(p.k, p.v) for p in pairs] == [("a", "x+y"), ("b", "é"), ("c", "100%")]


def test_components_match_union_find(spark):
    rng = random.Random(1)
    graphs = [[("u10", "aa"), ("u10", "dd"), ("u11", "cc"), ("u11", "dd")]]
    graphs += [[(rng.randrange(14), rng.randrange(14)) for _ in range(12)] for _ in range(60)]
    edges, expected = [], {}
    for g, graph in enumerate(graphs):
        named = [(f"{g}:{a}", f"{g}:{b}") for a, b in graph]
        edges += named
        label = {n: n for edge in named for n in edge}
        for _ in label:
            for a, b in named:
                label[a] = label[b] = min(label[a], label[b])
        expected |= label
    got = connected_components(spark.createDataFrame(edges, "a string, b string")).collect()
    assert {r.node: r.label for r in got} == expected


def test_readers_get_the_last_refresh(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(3):
        publish.refresh_dashboard_tables(spark, small_dir, root)
    runs = sorted(os.listdir(f"{root}/platform_stats"), key=lambda r: os.path.getmtime(f"{root}/platform_stats/{r}"))
    files = publish.published_table(spark, root, "platform_stats").inputFiles()
    assert all(runs[-1] in f for f in files)


def test_rebuild_replaces_stale_days_of_the_range_only(spark, small_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    old = [(1, ts("2020-01-02"), dt.date(2020, 1, 2), "/stale"), (2, ts("2020-01-09"), dt.date(2020, 1, 9), "/kept")]
    (spark.createDataFrame(old, "view_id long, ts timestamp, day date, page string")
     .withColumns({"user_id": F.lit(None).cast("long"), "session_id": F.lit(None).cast("string")})
     .write.partitionBy("day").parquet(path))
    rebuilt = publish.rebuild_page_views_range(spark, small_dir, path, dt.date(2020, 1, 1), dt.date(2020, 1, 3))
    assert rebuilt.count() == 0
    assert [r.page for r in spark.read.parquet(path).where("view_id is not null").collect()] == ["/kept"]


def test_new_posts_that_arrive_days_late_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Posts made up for this test; 1 is repeated within the delay, 3 and 4 come days late.
    batches = [[(1, "2026-01-10 10:00"), (2, "2026-01-10 11:00")],
               [(1, "2026-01-10 10:30"), (3, "2026-01-05 09:00")], [(4, "2026-01-01 00:30"), (3, "2026-01-05 09:10")]]
    for batch in batches:
        rows = [{"request_id": i, "received_at": ts(t), "body": '{"page": "/"}'} for i, t in batch]
        make(spark, "page_view_requests", rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        source = spark.readStream.schema(SCHEMAS["page_view_requests"]).parquet(f"{folder}/in")
        stream_ingest.page_view_dedup_watermark_stream(source, f"{folder}/t", f"{folder}/c").awaitTermination()
    assert sorted(r.view_id for r in spark.read.parquet(f"{folder}/t").collect()) == [1, 2, 3, 4]
