"""Exact distinct viewers that add up over days.

A viewer counts for a venue on the day of the first visit only.  Totals are then sums over
days, so a nightly run reads the views of new days and no older ones.  (Bitmaps of viewers for each
day would add up too, but take kilobytes for a venue with a single viewer.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.operators.stats import views_with_venue_id

# Stands for the whole site in place of a venue id; pages can't name a negative id.
SITE = -1
VISITOR = ["venue_id", "signed_in", "visitor"]
VISITS = "venue_id long, signed_in boolean, visitor string, day date"
COUNTS = "venue_id long, view_count long, unique_users long, unique_sessions long, day date"


def _per_venue(page_views: DataFrame) -> DataFrame:
    """Each view once for the site and once for the venue that its page names, if any."""
    named = views_with_venue_id(page_views)
    return (named.withColumn("venue_id", F.explode(F.array(F.lit(SITE).cast("long"), "venue_id")))
            .where("venue_id is not null"))


def first_visits(page_views: DataFrame, known: DataFrame) -> DataFrame:
    """Users and sessions of ``page_views`` (with ``day``) that ``known`` lacks, and their first day."""
    visitors = F.array(F.struct(F.lit(True).alias("signed_in"), F.col("user_id").cast("string").alias("visitor")),
                       F.struct(F.lit(False).alias("signed_in"), F.col("session_id").alias("visitor")))
    return (_per_venue(page_views).select("venue_id", "day", F.inline(visitors)).where("visitor is not null")
            .groupBy(*VISITOR).agg(F.min("day").alias("day"))
            .join(known.select(*VISITOR), VISITOR, "left_anti"))


def daily_counts(page_views: DataFrame, visits: DataFrame) -> DataFrame:
    """Per venue and day: views, and the users and sessions whose first visit it was."""
    views = _per_venue(page_views).groupBy("venue_id", "day").agg(F.count(F.lit(1)).alias("view_count"))
    new = visits.groupBy("venue_id", "day").agg(F.count_if("signed_in").alias("unique_users"),
                                                F.count_if(~F.col("signed_in")).alias("unique_sessions"))
    return views.join(new, ["venue_id", "day"], "left").na.fill(0, ["unique_users", "unique_sessions"])


def total_counts(daily: DataFrame) -> DataFrame:
    """Per venue, and for the site, the counts over all days."""
    return daily.groupBy("venue_id").agg(*[F.sum(c).alias(c) for c in
                                           ("view_count", "unique_users", "unique_sessions")])
