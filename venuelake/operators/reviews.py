"""Review reports: rating summaries, shrunk rankings, verification and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _known(venues: DataFrame, reviews: DataFrame) -> DataFrame:
    return reviews.join(venues.select("venue_id"), "venue_id", "left_semi")


def venue_rating_summary(venues: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewed venue: reviews, mean rating and the count of each star rating."""
    rating = F.col("rating")
    return _known(venues, reviews).groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(rating.cast("double")).alias("avg_rating"),
        *[F.count_if(rating == s).alias(f"stars_{s}") for s in range(1, 6)])


def top_rated_venues(venues: DataFrame, reviews: DataFrame, k: int = 20,
                     prior_weight: int = 10, min_reviews: int = 5) -> DataFrame:
    """The ``k`` best venues by rating shrunk toward the platform mean.

    score = (sum of ratings + m * C) / (reviews + m), with C the mean of all
    ratings of catalogue venues and m = ``prior_weight``; only venues with at
    least ``min_reviews`` reviews are ranked.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    per_venue = _known(venues, reviews).groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("rating_sum"))
    # The platform mean is a single number, read once and used as a literal.
    c = per_venue.agg(F.sum("rating_sum") / F.sum("reviews")).first()[0]
    m = F.lit(float(prior_weight))
    prior = F.lit(c).cast("double")
    scored = (per_venue.where(F.col("reviews") >= min_reviews)
              .select("venue_id", "reviews",
                      (F.col("rating_sum") / F.col("reviews")).cast("double").alias("avg_rating"),
                      ((F.col("rating_sum") + m * prior) / (F.col("reviews") + m))
                      .cast("double").alias("score")))
    top = scored.orderBy(F.desc("score"), F.asc("venue_id")).limit(k)
    order = Window.orderBy(F.desc("score"), F.asc("venue_id"))
    return top.select(F.row_number().over(order).alias("rank"), "venue_id", "reviews",
                      "avg_rating", "score")


def verified_review_share(venues: DataFrame, reviews: DataFrame,
                          bookings: DataFrame) -> DataFrame:
    """Per reviewed venue: reviews backed by a booking of the same venue and user."""
    matching = bookings.select("booking_id", "venue_id", "user_id", F.lit(True).alias("_hit"))
    checked = (_known(venues, reviews).select("venue_id", "user_id", "booking_id")
               .join(matching, ["booking_id", "venue_id", "user_id"], "left"))
    return (checked.groupBy("venue_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.coalesce("_hit", F.lit(False))).alias("verified"))
            .withColumn("unverified", F.col("reviews") - F.col("verified"))
            .withColumn("verified_share",
                        (F.col("verified") / F.col("reviews")).cast("double")))


def latest_review_per_user_venue(reviews: DataFrame) -> DataFrame:
    """Each user's latest review of each venue, with how many earlier ones it replaces."""
    latest = F.max_by(F.struct("review_id", "booking_id", "rating", "title", "comment",
                               "created_at"),
                      F.struct("created_at", "review_id"))
    return (reviews.groupBy("user_id", "venue_id")
            .agg(latest.alias("_r"), (F.count(F.lit(1)) - 1).alias("earlier_reviews"))
            .select("user_id", "venue_id", "_r.review_id", "_r.booking_id", "_r.rating",
                    "_r.title", "_r.comment", "_r.created_at", "earlier_reviews"))
