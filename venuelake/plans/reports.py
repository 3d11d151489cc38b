"""Reporting jobs over views, bookings and reviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.operators import (booking_log, bookings, engagement, ingest, learning, quality, reviews,
                                 search, sessions, stats)
from venuelake.operators import graph
from venuelake.plans.changes import write_snapshot
from venuelake.plans.inputs import page_views, tables
from venuelake.plans.publish import append_page_views
from venuelake.session import scratch_path
from venuelake.sources.tables import PAGE_VIEWS

# Tables of the quality report.
PROFILED = ("users", "venues", "page_view_requests", "bookings", "reviews", "registrations", "venue_changes",
            "api_requests")
# Report date used by the scheduled runs of the trend reports.
TRENDING_AS_OF = dt.date(2026, 6, 30)


def venue_stats(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return stats.venue_stats(t.venues, page_views(spark, base), t.bookings, t.reviews)


def platform_stats(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return stats.platform_stats(t.users, t.venues, page_views(spark, base), t.bookings, t.reviews)


def owner_dashboard(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return stats.owner_dashboard(t.users, t.venues, page_views(spark, base), t.bookings,
                                 t.reviews)


def popular_venues(spark: SparkSession, base: str) -> DataFrame:
    return stats.popular_venues(tables(spark, base).venues, page_views(spark, base), limit=6)


def popular_venues_by_city(spark: SparkSession, base: str) -> DataFrame:
    return stats.popular_venues_by_city(tables(spark, base).venues, page_views(spark, base))


def city_market_summary(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return stats.city_market_summary(t.venues, page_views(spark, base), t.bookings, t.reviews)


def featured_venue_lift(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return stats.featured_venue_lift(t.venues, page_views(spark, base), t.bookings, t.reviews)


def record_page_views(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Append the page views that the table at ``path`` lacks and return the whole table.

    A rerun adds no rows; a view already stored keeps its time, whatever copies follow.
    """
    views = append_page_views(spark, tables(spark, base).page_view_requests, path or scratch_path(spark, "page_views"))
    return views.select(*PAGE_VIEWS.names)


def page_view_body_quality(spark: SparkSession, base: str) -> DataFrame:
    return ingest.page_view_body_quality(tables(spark, base).page_view_requests)


# ---------------------------------------------------------------- bookings

def venue_revenue_report(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return bookings.venue_revenue_report(t.venues, t.bookings)


def owner_revenue_report(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return bookings.owner_revenue_report(t.venues, t.bookings)


def revenue_by_month(spark: SparkSession, base: str) -> DataFrame:
    return bookings.revenue_by_month(tables(spark, base).bookings)


def cancellation_rates(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return bookings.cancellation_rates(t.venues, t.bookings)


def booking_lead_time_stats(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return bookings.booking_lead_time_stats(t.venues, t.bookings)


def user_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    return bookings.user_lifetime_value(tables(spark, base).bookings)


def double_bookings(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return bookings.double_bookings(t.venues, t.bookings)


def venue_occupancy_calendar(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return bookings.venue_occupancy_calendar(t.venues, t.bookings)


def owner_response_times(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return booking_log.owner_response_times(t.venues, t.bookings, t.booking_status_changes)


def owner_monthly_statements(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the owners' statements of all months to a new folder and return them."""
    t = tables(spark, base)
    return write_snapshot(booking_log.owner_monthly_statements(t.venues, t.bookings, t.booking_status_changes),
                          path or scratch_path(spark, "owner_statements"))


def booking_attribution(spark: SparkSession, base: str) -> DataFrame:
    return search.booking_attribution(page_views(spark, base, materialize=True), tables(spark, base).bookings)


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return bookings.payment_reconciliation(tables(spark, base).bookings)


# ---------------------------------------------------------------- reviews

def venue_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return reviews.venue_rating_summary(t.venues, t.reviews)


def top_rated_venues(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return reviews.top_rated_venues(t.venues, t.reviews, k=20)


def verified_review_share(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return reviews.verified_review_share(t.venues, t.reviews, t.bookings)


def latest_review_per_user_venue(spark: SparkSession, base: str) -> DataFrame:
    return reviews.latest_review_per_user_venue(tables(spark, base).reviews)


# ---------------------------------------------------------------- engagement

def daily_venue_views(spark: SparkSession, base: str) -> DataFrame:
    return engagement.daily_venue_views(tables(spark, base).venues, page_views(spark, base, materialize=True))


def rolling_7day_venue_views(spark: SparkSession, base: str) -> DataFrame:
    return engagement.rolling_7day_venue_views(tables(spark, base).venues,
                                               page_views(spark, base))


def trending_venues(spark: SparkSession, base: str) -> DataFrame:
    return engagement.trending_venues(tables(spark, base).venues, page_views(spark, base),
                                      TRENDING_AS_OF, k=20)


def venue_view_rank_daily(spark: SparkSession, base: str) -> DataFrame:
    return engagement.venue_view_rank_daily(tables(spark, base).venues, page_views(spark, base, materialize=True))


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return engagement.daily_active_users(page_views(spark, base, materialize=True))


def new_vs_returning_visitors(spark: SparkSession, base: str) -> DataFrame:
    return engagement.new_vs_returning_visitors(page_views(spark, base, materialize=True))


def signup_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return engagement.signup_cohort_retention(t.users, page_views(spark, base), t.bookings)


def visit_to_booking_conversion(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return engagement.visit_to_booking_conversion(t.venues, page_views(spark, base, materialize=True), t.bookings)


def booking_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return engagement.booking_funnel_daily(t.venues, page_views(spark, base), t.bookings)


# ---------------------------------------------------------------- sessions and graphs

def sessionize_page_views(spark: SparkSession, base: str) -> DataFrame:
    return sessions.sessionize_page_views(page_views(spark, base, materialize=True))


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_summary(tables(spark, base).venues, page_views(spark, base, materialize=True))


def co_viewed_venues(spark: SparkSession, base: str) -> DataFrame:
    return sessions.co_viewed_venues(tables(spark, base).venues, page_views(spark, base, materialize=True))


def venue_co_view_rank(spark: SparkSession, base: str) -> DataFrame:
    return graph.venue_co_view_rank(tables(spark, base).venues, page_views(spark, base, materialize=True))


def visitor_identity_graph(spark: SparkSession, base: str) -> DataFrame:
    return graph.visitor_identity_graph(page_views(spark, base, materialize=True))


# ---------------------------------------------------------------- search and referrals

def search_terms_report(spark: SparkSession, base: str) -> DataFrame:
    return search.search_terms_report(page_views(spark, base))


def search_city_demand(spark: SparkSession, base: str) -> DataFrame:
    return search.search_city_demand(tables(spark, base).venues, page_views(spark, base))


def search_to_booking_conversion(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return search.search_to_booking_conversion(t.venues, page_views(spark, base), t.bookings)


def referral_sources(spark: SparkSession, base: str) -> DataFrame:
    return search.referral_sources(page_views(spark, base))


def unattributed_page_views(spark: SparkSession, base: str) -> DataFrame:
    return search.unattributed_page_views(tables(spark, base).venues, page_views(spark, base))


# ---------------------------------------------------------------- data quality

def duplicate_accounts_by_email(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_accounts_by_email(tables(spark, base).users)


def orphan_references_report(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return quality.orphan_references_report(t.users, t.venues, t.bookings, t.reviews,
                                            t.venue_changes, page_views(spark, base))


def table_quality_report(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return quality.table_quality_report({name: getattr(t, name) for name in PROFILED})


def repeated_requests_report(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return quality.repeated_requests_report(t.page_view_requests, t.api_requests)


# ---------------------------------------------------------------- learned outputs

def venue_recommendations(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return learning.venue_recommendations(t.venues, page_views(spark, base, materialize=True), t.bookings)


def demand_forecast_by_city(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return learning.demand_forecast_by_city(t.venues, page_views(spark, base), t.bookings)
