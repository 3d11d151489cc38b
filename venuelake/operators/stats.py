"""Venue statistics, owner dashboards, platform totals and popularity rankings.

Facts are aggregated to one row per venue id before any join, so a venue with
many views, bookings and reviews never multiplies rows, and the join with the
catalogue only sees pre-aggregated rows.  The hot venue that carries a large
share of all views is split by the map-side partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.ids import venue_page_id
from venuelake.functions.text import city_key

STATS_COLUMNS = ["view_count", "unique_users", "unique_sessions", "booking_count",
                 "revenue", "review_count", "avg_rating"]
REVENUE_TYPE = "decimal(28,2)"
def _zero():
    return F.lit(0).cast("bigint")


def views_with_venue_id(page_views: DataFrame) -> DataFrame:
    """``page_views`` with ``venue_id``: the id its page names under the exact rule, or null."""
    return page_views.withColumn("venue_id", venue_page_id(F.col("page")))


def credited_views(page_views: DataFrame, venues: DataFrame) -> DataFrame:
    """Views credited to a catalogue venue (exact '/venues/<digits>' page of a known id)."""
    candidates = views_with_venue_id(page_views).where(F.col("venue_id").isNotNull())
    return candidates.join(venues.select("venue_id"), "venue_id", "left_semi")


def view_facts(page_views: DataFrame) -> DataFrame:
    """Per venue id named by a page: views and distinct non-null users and sessions."""
    return (views_with_venue_id(page_views).where(F.col("venue_id").isNotNull())
            .groupBy("venue_id")
            .agg(F.count(F.lit(1)).alias("view_count"),
                 F.count_distinct("user_id").alias("unique_users"),
                 F.count_distinct("session_id").alias("unique_sessions")))


def view_counts(page_views: DataFrame) -> DataFrame:
    """Per venue id named by a page: the number of views."""
    return (views_with_venue_id(page_views).where(F.col("venue_id").isNotNull())
            .groupBy("venue_id").agg(F.count(F.lit(1)).alias("view_count")))


def booking_facts(bookings: DataFrame) -> DataFrame:
    return (bookings.groupBy("venue_id")
            .agg(F.count(F.lit(1)).alias("booking_count"),
                 F.sum("amount").cast(REVENUE_TYPE).alias("revenue")))


def review_facts(reviews: DataFrame) -> DataFrame:
    return (reviews.groupBy("venue_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.avg(F.col("rating").cast("double")).alias("avg_rating")))


def venue_stats(venues: DataFrame, page_views: DataFrame, bookings: DataFrame,
                reviews: DataFrame) -> DataFrame:
    """One row per catalogue venue: views, distinct viewers and sessions, bookings,
    revenue (currency ignored), reviews and mean rating.  Facts of unknown
    venue ids are dropped by the left joins from the catalogue."""
    return stats_of_venues(venues, view_facts(page_views), bookings, reviews)


def stats_of_venues(venues: DataFrame, views: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """:func:`venue_stats` with ``views`` counted already, as :func:`view_facts` does."""
    joined = (venues.select("venue_id")
              .join(views, "venue_id", "left")
              .join(booking_facts(bookings), "venue_id", "left")
              .join(review_facts(reviews), "venue_id", "left"))
    return joined.select(
        "venue_id",
        *[F.coalesce(c, _zero()).alias(c) for c in
          ("view_count", "unique_users", "unique_sessions", "booking_count")],
        F.coalesce("revenue", F.lit(0).cast(REVENUE_TYPE)).alias("revenue"),
        F.coalesce("review_count", _zero()).alias("review_count"),
        "avg_rating")


def platform_stats(users: DataFrame, venues: DataFrame, page_views: DataFrame,
                   bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Exactly one row of platform totals, even on empty input.

    Each table is reduced by its own global aggregate (so only the page views
    go through the distinct counting), and the one-row results are stacked and
    folded into a single row; distinct viewers and sessions are counted over
    the whole input rather than summed per venue.
    """
    return platform_totals(users, venues, page_views.agg(
        F.count(F.lit(1)).alias("view_count"), F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions")), bookings, reviews)


def platform_totals(users: DataFrame, venues: DataFrame, views: DataFrame, bookings: DataFrame,
                    reviews: DataFrame) -> DataFrame:
    """:func:`platform_stats` with the views counted already, in one row."""
    parts = [
        users.agg(F.count(F.lit(1)).alias("user_count")),
        venues.agg(F.count(F.lit(1)).alias("venue_count")),
        views,
        bookings.agg(F.count(F.lit(1)).alias("booking_count"),
                     F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue")),
        reviews.agg(F.count(F.lit(1)).alias("review_count"),
                    F.avg(F.col("rating").cast("double")).alias("avg_rating")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in
                         ("user_count", "venue_count", "view_count", "unique_users",
                          "unique_sessions", "booking_count", "revenue", "review_count",
                          "avg_rating")])


def owners(users: DataFrame) -> DataFrame:
    """Accounts with role 'owner' (exact)."""
    return users.where(F.col("role") == "owner").select(F.col("user_id").alias("owner_id"))


def lowest_venue_per_owner(venues: DataFrame) -> DataFrame:
    """Each owner's lowest-id venue: one row per owner_id, all venue columns.

    The minimum is a partial aggregate, and the rows are picked by a join on
    the unique venue id, so an owner with a very large portfolio is never
    gathered into one task.
    """
    lowest = venues.groupBy("owner_id").agg(F.min("venue_id").alias("venue_id"))
    return venues.join(lowest, ["owner_id", "venue_id"], "left_semi")


def venues_by_owner(users: DataFrame, venues: DataFrame) -> DataFrame:
    """For every owner with a venue: that owner's lowest-id venue."""
    return (lowest_venue_per_owner(venues.join(owners(users), "owner_id", "left_semi"))
            .select("owner_id", "venue_id", "name", "city", "category", "is_featured"))


def owner_dashboard(users: DataFrame, venues: DataFrame, page_views: DataFrame,
                    bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every owner's dashboard: their lowest-id venue's statistics, or a 'no_venue' failure."""
    owned = lowest_venue_per_owner(venues.select("owner_id", "venue_id"))
    return dashboards_of_owners(users, owned, venue_stats(owned.select("venue_id"), page_views, bookings, reviews))


def dashboards_of_owners(users: DataFrame, owned: DataFrame, stats: DataFrame) -> DataFrame:
    """:func:`owner_dashboard` from each owner's venue and the statistics of venues."""
    found = F.col("venue_id").isNotNull()
    return (owners(users)
            .join(owned, "owner_id", "left")
            .join(stats, "venue_id", "left")
            .select("owner_id", found.alias("success"),
                    F.when(~found, F.lit("no_venue")).alias("message"),
                    "venue_id", *STATS_COLUMNS))


def _validated_limit(limit: int) -> int:
    if not isinstance(limit, int) or isinstance(limit, bool):
        raise ValueError(f"limit must be an integer, got {limit!r}")
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return limit


def venue_view_totals(venues: DataFrame, page_views: DataFrame) -> DataFrame:
    """Every catalogue venue with its view count (0 without views)."""
    return (venues.select("venue_id", "name", "city")
            .join(view_counts(page_views), "venue_id", "left")
            .withColumn("view_count", F.coalesce("view_count", _zero())))


def popular_venues(venues: DataFrame, page_views: DataFrame, limit: int = 6) -> DataFrame:
    """The ``limit`` most viewed venues, by views descending then id, with their rank."""
    return most_viewed(venue_view_totals(venues, page_views), limit)


def most_viewed(totals: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` of venues (``venue_id``, ``name``, ``view_count``), ranked."""
    limit = _validated_limit(limit)
    top = (totals
           .orderBy(F.desc("view_count"), F.asc("venue_id")).limit(limit))
    # The window sees at most ``limit`` rows, already reduced by the top-k above.
    order = Window.orderBy(F.desc("view_count"), F.asc("venue_id"))
    return top.select("venue_id", "name", "view_count",
                      F.row_number().over(order).alias("rank"))


def popular_venues_by_city(venues: DataFrame, page_views: DataFrame,
                           limit: int = 6) -> DataFrame:
    """Per normalised city key, the ``limit`` most viewed venues (ties by id)."""
    limit = _validated_limit(limit)
    ranked = (venue_view_totals(venues, page_views)
              .withColumn("city_key", city_key(F.col("city")))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("city_key")
                  .orderBy(F.desc("view_count"), F.asc("venue_id")))))
    # A rank filter lets Spark cut each city to ``limit`` rows before the shuffle.
    return (ranked.where(F.col("rank") <= limit)
            .select("city_key", "rank", "venue_id", "name", "view_count"))


def city_market_summary(venues: DataFrame, page_views: DataFrame, bookings: DataFrame,
                        reviews: DataFrame) -> DataFrame:
    """Per city key: supply, featured venues, views, bookings, realised EUR revenue, ratings."""
    realised_eur = (F.col("status").isin("confirmed", "completed")
                    & (F.upper(F.trim("currency")) == "EUR"))
    booked = (bookings.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.when(realised_eur, F.col("amount"))).alias("gross_eur")))
    rated = reviews.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("rating_sum"))
    per_venue = (venues.select("venue_id", "is_featured", city_key(F.col("city")).alias("city_key"))
                 .join(view_counts(page_views), "venue_id", "left")
                 .join(booked, "venue_id", "left")
                 .join(rated, "venue_id", "left"))
    return per_venue.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("venues"),
        F.count_if(F.col("is_featured")).alias("featured"),
        F.coalesce(F.sum("view_count"), _zero()).alias("views"),
        F.coalesce(F.sum("bookings"), _zero()).alias("bookings"),
        F.coalesce(F.sum("gross_eur"), F.lit(0)).cast(REVENUE_TYPE).alias("gross_eur"),
        F.coalesce(F.sum("reviews"), _zero()).alias("reviews"),
        (F.sum("rating_sum") / F.sum("reviews")).cast("double").alias("avg_rating"))


def featured_venue_lift(venues: DataFrame, page_views: DataFrame, bookings: DataFrame,
                        reviews: DataFrame) -> DataFrame:
    """Featured versus other venues: mean views, bookings and revenue, pooled mean rating.

    Venues without facts count as zero in the means; the rating is the mean of
    all the group's ratings, not a mean of per-venue means.
    """
    rated = reviews.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.sum("rating").alias("_rating_sum"))
    per_venue = (venues.select("venue_id", "is_featured")
                 .join(view_counts(page_views), "venue_id", "left")
                 .join(booking_facts(bookings), "venue_id", "left")
                 .join(rated, "venue_id", "left"))
    venues_n = F.count(F.lit(1))
    return per_venue.groupBy("is_featured").agg(
        venues_n.alias("venues"),
        (F.coalesce(F.sum("view_count"), _zero()) / venues_n).alias("avg_views"),
        (F.coalesce(F.sum("booking_count"), _zero()) / venues_n).alias("avg_bookings"),
        (F.coalesce(F.sum("revenue"), F.lit(0)).cast("double") / venues_n).alias("avg_revenue"),
        (F.sum("_rating_sum") / F.sum("_reviews")).cast("double").alias("avg_rating"))
