"""Laws the jobs promise, checked on the small tables."""

import pytest
from pyspark.sql import functions as F

from venuelake.operators import catalog, ingest, search, stats, traffic
from venuelake.plans import publish
from venuelake.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, small_dir):
    return Tables(spark, small_dir)


@pytest.fixture(scope="module")
def views(t):
    return ingest.record_page_views(t.page_view_requests).cache()


def rows(df):
    return sorted(map(repr, df.collect()))


def test_top_k_is_prefix_of_top_k_plus_one(t, views):
    for k in range(0, 8):
        small = [r.venue_id for r in stats.popular_venues(t.venues, views, k).collect()]
        big = [r.venue_id for r in stats.popular_venues(t.venues, views, k + 1).collect()]
        assert small == big[:k]


def test_attributed_plus_unattributed_is_total(t, views):
    total = stats.platform_stats(t.users, t.venues, views, t.bookings, t.reviews).first().view_count
    credited = stats.venue_stats(t.venues, views, t.bookings, t.reviews).agg(F.sum("view_count")).first()[0]
    other = search.unattributed_page_views(t.venues, views).agg(F.sum("view_count")).first()[0]
    assert credited + other == total


def test_traffic_counts_each_request_once(t):
    total = traffic.endpoint_traffic(t.api_requests).agg(F.sum("request_count")).first()[0]
    assert total == t.api_requests.select("request_id").distinct().count()


def test_body_quality_rows_sum_to_table(t):
    total = ingest.page_view_body_quality(t.page_view_requests).agg(F.sum("rows")).first()[0]
    assert total == t.page_view_requests.count()


def test_standardised_cities_are_stable(t, spark):
    clean = catalog.standardize_venue_cities(t.venues)
    relabelled = t.venues.join(clean.select("venue_id", "city_clean"), "venue_id") \
        .drop("city").withColumnRenamed("city_clean", "city")
    again = catalog.standardize_venue_cities(relabelled)
    assert rows(again.select("venue_id", "city_clean")) == rows(clean.select("venue_id", "city_clean"))
    keys = clean.select(F.lower("city_clean").alias("k"), "city_clean").distinct()
    assert keys.groupBy("k").count().where("count > 1").count() == 0


def test_results_do_not_depend_on_partitioning(t, views, spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(stats.venue_stats(t.venues, views, t.bookings, t.reviews))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows(stats.venue_stats(t.venues, views.repartition(3), t.bookings, t.reviews))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_dashboard_refresh_publishes_consistent_tables(t, spark, small_dir, views):
    import tempfile
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    platform = publish.refresh_dashboard_tables(spark, small_dir, root)
    assert rows(platform) == rows(stats.platform_stats(t.users, t.venues, views, t.bookings, t.reviews))
    published = publish.published_table(spark, root, "venue_stats")
    assert rows(published) == rows(stats.venue_stats(t.venues, views, t.bookings, t.reviews))
    popular = publish.published_table(spark, root, "popular_venues")
    assert rows(popular) == rows(stats.popular_venues(t.venues, views, 6))
