"""Physical plans: no cross products or row-at-a-time Python, pruned scans, copies of a
page-view post collapsed before they are shuffled."""

import re

import pytest

from venuelake.operators import ingest, stats, traffic
from venuelake.plans import catalogue, reports
from venuelake.plans import traffic as traffic_jobs
from venuelake.sources.tables import Tables

JOBS = [reports.venue_stats, reports.platform_stats, reports.owner_dashboard,
        reports.popular_venues, reports.co_viewed_venues, reports.session_summary,
        reports.daily_active_users, reports.visit_to_booking_conversion,
        reports.top_rated_venues, reports.demand_forecast_by_city,
        catalogue.venues_by_owner, traffic_jobs.endpoint_traffic]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cross_products_or_row_udfs(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_page_view_copies_collapse_before_the_request_id_shuffle(spark, small_dir):
    spark.catalog.clearCache()  # a cached copy from another test would hide the plan
    plan = plan_of(ingest.record_page_views(Tables(spark, small_dir).page_view_requests))
    assert plan.count("hashpartitioning(request_id") == 1
    below = plan.split("hashpartitioning(request_id")[1]
    assert "partial_min_by" in below


def test_scans_read_only_needed_columns(spark, small_dir):
    spark.catalog.clearCache()
    t = Tables(spark, small_dir)
    views = ingest.record_page_views(t.page_view_requests)
    plan = plan_of(stats.venue_stats(t.venues, views, t.bookings, t.reviews))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "venue_id:bigint,amount:decimal(18,2)" in schemas
    assert "venue_id:bigint,rating:int" in schemas
    assert "venue_id:bigint" in schemas


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(traffic.social_signin_summary(Tables(spark, small_dir).api_requests))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(service,social\)", plan)
