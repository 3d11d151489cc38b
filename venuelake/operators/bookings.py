"""Booking reports: revenue, cancellations, lead times, customers and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.percentiles import nearest_rank_summary
from venuelake.functions.time import utc_day, utc_month

MONEY = "decimal(28,2)"
REALISED = ("confirmed", "completed")


def _realised() -> F.Column:
    return F.col("status").isin(*REALISED)


def currency_code(col: F.Column) -> F.Column:
    """Currency trimmed and upper-cased ('eur ' and 'EUR' are one code)."""
    return F.upper(F.trim(col))


def _money_sum(col: F.Column) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def venue_revenue_report(venues: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per catalogue venue and currency: bookings by status, realised gross, fees and net."""
    known = bookings.join(venues.select("venue_id"), "venue_id", "left_semi")
    status = F.col("status")
    report = (known.withColumn("currency_code", currency_code(F.col("currency")))
              .groupBy("venue_id", "currency_code").agg(
                  F.count(F.lit(1)).alias("bookings"),
                  F.count_if(_realised()).alias("realised"),
                  F.count_if(status == "cancelled").alias("cancelled"),
                  F.count_if(status == "refunded").alias("refunded"),
                  F.count_if(status == "pending").alias("pending"),
                  _money_sum(F.when(_realised(), F.col("amount"))).alias("gross"),
                  _money_sum(F.when(_realised(), F.col("payment.fee"))).alias("fees")))
    return report.withColumn("net", (F.col("gross") - F.col("fees")).cast(MONEY))


def owner_revenue_report(venues: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per owner and currency: venues owned, venues earning, bookings and realised revenue."""
    owned = venues.groupBy("owner_id").agg(F.count(F.lit(1)).alias("venues_owned"))
    per_venue = venue_revenue_report(venues, bookings).join(
        venues.select("venue_id", "owner_id"), "venue_id")
    rolled = per_venue.groupBy("owner_id", "currency_code").agg(
        F.count(F.lit(1)).alias("venues_with_bookings"),
        F.sum("bookings").alias("bookings"),
        F.sum("realised").alias("realised"),
        F.sum("gross").cast(MONEY).alias("gross"),
        F.sum("net").cast(MONEY).alias("net"))
    return (rolled.join(owned, "owner_id")
            .select("owner_id", "currency_code", "venues_owned", "venues_with_bookings",
                    "bookings", "realised", "gross", "net"))


def revenue_by_month(bookings: DataFrame) -> DataFrame:
    """Monthly booking volume and amounts by currency code and status, all bookings."""
    return (bookings
            .withColumn("month", utc_month("created_at"))
            .withColumn("currency_code", currency_code(F.col("currency")))
            .groupBy("month", "currency_code", "status").agg(
                F.count(F.lit(1)).alias("bookings"),
                _money_sum(F.col("amount")).alias("amount"),
                F.count_if(F.col("amount").isNull()).alias("missing_amount"),
                F.sum(F.col("guests").cast("bigint")).alias("guests")))


def _with_category(venues: DataFrame, bookings: DataFrame) -> DataFrame:
    return bookings.join(venues.select("venue_id", "category"), "venue_id")


def cancellation_rates(venues: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per venue category: bookings, cancellations, refunds and their combined rate."""
    per_venue = bookings.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.count_if(F.col("status") == "refunded").alias("refunded"))
    return (per_venue.join(venues.select("venue_id", "category"), "venue_id")
            .groupBy("category").agg(
                F.sum("bookings").alias("bookings"),
                F.sum("cancelled").alias("cancelled"),
                F.sum("refunded").alias("refunded"))
            .withColumn("cancel_rate",
                        ((F.col("cancelled") + F.col("refunded")) / F.col("bookings"))
                        .cast("double")))


def booking_lead_time_stats(venues: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per venue category: days from booking to event, nearest-rank p50 and p90, min, max, mean."""
    leads = (_with_category(venues, bookings)
             .select("category",
                     F.datediff("event_date", utc_day("created_at")).alias("lead_days")))
    summary = nearest_rank_summary(leads, ["category"], "lead_days",
                                   {"p50_days": 50, "p90_days": 90})
    return summary.select(
        "category", F.col("n").alias("bookings"),
        F.col("min").cast("int").alias("min_days"),
        F.col("p50_days").cast("int"), F.col("p90_days").cast("int"),
        F.col("max").cast("int").alias("max_days"),
        F.col("mean").cast("double").alias("mean_days"))


def user_lifetime_value(bookings: DataFrame) -> DataFrame:
    """Per booking customer: bookings, realised bookings and EUR spend, first and last booking."""
    eur = _realised() & (currency_code(F.col("currency")) == "EUR")
    return bookings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(_realised()).alias("realised"),
        _money_sum(F.when(eur, F.col("amount"))).alias("gross_eur"),
        F.min("created_at").alias("first_booking_at"),
        F.max("created_at").alias("last_booking_at"),
        F.count_distinct("venue_id").alias("distinct_venues"))


def double_bookings(venues: DataFrame, bookings: DataFrame) -> DataFrame:
    """Venue and event date pairs held by two or more realised bookings."""
    realised = (bookings.where(_realised())
                .join(venues.select("venue_id"), "venue_id", "left_semi"))
    grouped = realised.groupBy("venue_id", "event_date").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sort_array(F.collect_list("booking_id")).alias("booking_ids"),
        F.count_distinct("user_id").alias("users"),
        F.min("created_at").alias("first_created_at"))
    return grouped.where(F.col("bookings") >= 2)


def payment_reconciliation(bookings: DataFrame) -> DataFrame:
    """Bookings whose payment record disagrees with their status or amount, first issue only."""
    status, payment = F.col("status"), F.col("payment")
    issue = (F.when((status == "pending") & payment.isNotNull(), "paid_but_pending")
             .when(_realised() & payment.isNull(), "unpaid_but_realised")
             .when(F.col("amount").isNull() & (status != "pending"), "missing_amount")
             .when(F.col("payment.paid_at") < F.col("created_at"), "paid_before_booking")
             .when(payment.isNotNull() & F.col("payment.fee").isNull(), "missing_fee"))
    return (bookings.select("booking_id", "status", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def venue_occupancy_calendar(venues: DataFrame, bookings: DataFrame,
                             hours_per_day: int = 24) -> DataFrame:
    """Per catalogue venue and event date with realised bookings: how full the day is.

    Reports bookings, booked hours, guests in total and at most, the venue's
    capacity, and two flags for the operations team: a single booking with
    more guests than the capacity, and more hours booked than the day has.
    """
    realised = bookings.where(_realised())
    per_day = realised.groupBy("venue_id", "event_date").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.col("hours").cast("bigint")).alias("booked_hours"),
        F.sum(F.col("guests").cast("bigint")).alias("total_guests"),
        F.max("guests").alias("max_guests"))
    return (per_day.join(venues.select("venue_id", "capacity"), "venue_id")
            .select("venue_id", "event_date", "bookings", "booked_hours", "total_guests",
                    "max_guests", "capacity",
                    F.coalesce(F.col("max_guests") > F.col("capacity"), F.lit(False))
                    .alias("over_capacity"),
                    (F.col("booked_hours") > hours_per_day).alias("over_hours")))
