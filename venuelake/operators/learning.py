"""Learned outputs: venue recommendations (implicit-feedback ALS) and city demand forecasts."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.ranking import global_row_number
from venuelake.functions.text import city_key
from venuelake.functions.time import utc_month
from venuelake.operators.best_items import best_items
from venuelake.operators.stats import views_with_venue_id

BOOKING_WEIGHT = 5.0


def _add_month(day: _dt.date) -> _dt.date:
    """First day of the month after ``day``'s month."""
    return (day.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)


def interaction_strength(venues: DataFrame, page_views: DataFrame,
                         bookings: DataFrame) -> DataFrame:
    """Per (user, catalogue venue): views plus ``BOOKING_WEIGHT`` per booking."""
    viewed = (views_with_venue_id(page_views)
              .where(F.col("user_id").isNotNull() & F.col("venue_id").isNotNull())
              .groupBy("user_id", "venue_id").agg(F.count(F.lit(1)).cast("double").alias("w")))
    booked = (bookings.groupBy("user_id", "venue_id")
              .agg((F.count(F.lit(1)) * BOOKING_WEIGHT).alias("w")))
    return (viewed.unionByName(booked)
            .join(venues.select("venue_id"), "venue_id", "left_semi")
            .groupBy("user_id", "venue_id").agg(F.sum("w").alias("strength")))


def venue_recommendations(venues: DataFrame, page_views: DataFrame, bookings: DataFrame,
                          k: int = 10, rank: int = 4, max_iter: int = 10,
                          reg: float = 0.5, alpha: float = 1.0, seed: int = 7) -> DataFrame:
    """Top ``k`` unseen catalogue venues per signed-in user from implicit-feedback ALS.

    Views and bookings are the implicit signal.  The defaults were picked on
    held-out next bookings (each user's last booking hidden).  Every user gets ``k`` candidates
    more than the venues they have seen, so seen venues are always removed and ``k`` remain when
    possible.  Signed-in
    viewers without any venue get the ``k`` most popular ones, scored by their share of
    all interest.
    """
    # Training, candidates and popularity all read it; page views are derived once.
    strength = interaction_strength(venues, page_views, bookings).checkpoint()
    users = global_row_number(strength.select("user_id").distinct(),
                              [F.asc("user_id")], name="uix")
    items = global_row_number(strength.select("venue_id").distinct(),
                              [F.asc("venue_id")], name="iix")
    train = strength.join(users, "user_id").join(items, "venue_id")
    model = ALS(userCol="uix", itemCol="iix", ratingCol="strength", implicitPrefs=True,
                rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed,
                coldStartStrategy="drop", nonnegative=True).fit(train)
    seen = train.groupBy(F.col("uix").alias("user")).agg((F.count(F.lit(1)) + k).alias("wanted"))
    flat = best_items(model.userFactors, model.itemFactors, seen).select(
        F.col("user").alias("uix"), F.col("item").alias("iix"), "score")
    unseen = flat.join(train.select("uix", "iix"), ["uix", "iix"], "left_anti")
    ranked = unseen.withColumn("rank", F.row_number().over(
        Window.partitionBy("uix").orderBy(F.desc("score"), F.asc("iix"))))
    known = (ranked.where(F.col("rank") <= k)
             .join(users, "uix").join(items, "iix")
             .select("user_id", "rank", "venue_id", F.col("score").cast("double")))
    newcomers = (page_views.select("user_id").where(F.col("user_id").isNotNull()).distinct()
                 .join(strength, "user_id", "left_anti"))
    return known.unionByName(newcomers.select("user_id", F.inline(_popular(strength, k))))


def _popular(strength: DataFrame, k: int) -> F.Column:
    """The ``k`` venues of most interest as a constant list of ``rank, venue_id, score``."""
    total = F.sum(F.sum("strength")).over(Window.partitionBy())
    top = (strength.groupBy("venue_id").agg((F.sum("strength") / total).alias("score"))
           .orderBy(F.desc("score"), "venue_id").limit(k).collect())
    return F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(r.venue_id).cast("long").alias("venue_id"),
                              F.lit(r.score).alias("score")) for i, r in enumerate(top, 1)]
                   ).cast("array<struct<rank:int,venue_id:bigint,score:double>>")


def demand_forecast_by_city(venues: DataFrame, page_views: DataFrame, bookings: DataFrame,
                            forecast_month=None) -> DataFrame:
    """Next month's bookings per city key from a least-squares trend of recent months.

    Monthly bookings per city (by the venue's normalised city) over all
    complete months before the forecast month are fitted
    with a straight line; the forecast is the line's next value, never below
    zero.  Last month's bookings and views are reported beside it.
    ``forecast_month`` (a date) defaults to the month after the last booking;
    an earlier month evaluates the method on held-out history.
    """
    cities = venues.select("venue_id", city_key(F.col("city")).alias("city_key"))
    monthly_bookings = (bookings.join(cities, "venue_id")
                        .groupBy("city_key", utc_month("created_at")
                                 .alias("month"))
                        .agg(F.count(F.lit(1)).alias("bookings")))
    monthly_views = (views_with_venue_id(page_views).where(F.col("venue_id").isNotNull())
                     .groupBy("venue_id", utc_month("ts").alias("month"))
                     .agg(F.count(F.lit(1)).alias("views"))
                     .join(cities, "venue_id")
                     .groupBy("city_key", "month").agg(F.sum("views").alias("views")))
    if forecast_month is None:
        last = bookings.agg(utc_month(F.max("created_at"))).first()[0]
        forecast_month = None if last is None else _add_month(last)
    else:
        forecast_month = _dt.date.fromisoformat(str(forecast_month)[:10]).replace(day=1)
    first = bookings.agg(utc_month(F.min("created_at"))).first()[0]
    # Two months at least, so that a line can be fitted.
    history_months = 2 if first is None else max(
        2, 12 * (forecast_month.year - first.year) + forecast_month.month - first.month)
    grid = (cities.select("city_key").distinct()
            .withColumn("forecast_month", F.lit(forecast_month).cast("date"))
            .withColumn("_t", F.explode(F.sequence(F.lit(1), F.lit(history_months))))
            .withColumn("month", F.add_months("forecast_month", -F.col("_t"))))
    def beside(counts: DataFrame, name: str) -> DataFrame:
        """``counts`` under other names, to join venues without a city as well."""
        return counts.select(F.col("city_key").alias(f"{name}_city"), F.col("month").alias(f"{name}_month"), name)

    def same(name: str):
        return F.col("city_key").eqNullSafe(F.col(f"{name}_city")) & (F.col("month") == F.col(f"{name}_month"))

    series = (grid.join(beside(monthly_bookings, "bookings"), same("bookings"), "left")
              .join(beside(monthly_views, "views"), same("views"), "left")
              .select("city_key", "forecast_month", "month", "_t",
                      F.coalesce("bookings", F.lit(0)).cast("double").alias("y"),
                      F.coalesce("views", F.lit(0)).alias("views"),
                      (-F.col("_t")).cast("double").alias("x")))
    fit = series.groupBy("city_key", "forecast_month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max(F.when(F.col("_t") == 1, F.col("y"))).cast("bigint").alias("last_month_bookings"),
        F.max(F.when(F.col("_t") == 1, F.col("views"))).cast("bigint").alias("last_month_views"))
    slope = ((F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"))
             / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    return fit.select("city_key", "forecast_month",
                      F.greatest(intercept, F.lit(0.0)).alias("forecast_bookings"),
                      "last_month_bookings", "last_month_views")
