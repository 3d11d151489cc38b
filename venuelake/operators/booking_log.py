"""Reports from the status log of bookings: how fast owners answer, and what they are paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.percentiles import nearest_rank_summary
from venuelake.functions.time import utc_month
from venuelake.operators.bookings import MONEY, currency_code


def log_order() -> Column:
    """The order of the log; copies of a line are equal in it."""
    return F.struct("changed_at", "change_id")


def owner_response_times(venues: DataFrame, bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Per owner: bookings by answer, and how long they waited for it, in seconds.

    A booking's answer is its first change to confirmed or cancelled since it was created.
    """
    owned = bookings.select("booking_id", "venue_id", "created_at").join(venues.select("venue_id", "owner_id"), "venue_id")
    answers = (changes.where(F.col("status").isin("confirmed", "cancelled"))
               .join(owned.select("booking_id", "created_at"), "booking_id")
               .where(F.col("changed_at") >= F.col("created_at"))
               .groupBy("booking_id").agg(F.min(F.struct("changed_at", "change_id", "status")).alias("answer")))
    waited = (owned.join(answers, "booking_id", "left")
              .withColumn("seconds", (F.unix_micros("answer.changed_at") - F.unix_micros("created_at")) / 1_000_000))
    counts = waited.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("answer.status") == "confirmed").alias("confirmed"),
        F.count_if(F.col("answer.status") == "cancelled").alias("cancelled"),
        F.count_if(F.col("answer").isNull()).alias("unanswered"))
    times = nearest_rank_summary(waited, ["owner_id"], "seconds", {"p50_s": 50, "p90_s": 90})
    return (counts.join(times.select("owner_id", "p50_s", "p90_s", F.col("mean").alias("mean_s")), "owner_id", "left")
            .select("owner_id", "bookings", "confirmed", "cancelled", "unanswered", "p50_s", "p90_s", "mean_s"))


def payouts(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """When each booking was credited to its owner and when, if ever, it was taken back.

    It is credited at its first change to completed and taken back at its first change to refunded
    after that; whatever follows changes nothing.
    """
    changes = changes.join(bookings.select("booking_id"), "booking_id", "left_semi")
    credited = changes.where("status = 'completed'").groupBy("booking_id").agg(F.min(log_order()).alias("credited"))
    refunds = (changes.where("status = 'refunded'").join(credited, "booking_id").where(log_order() > F.col("credited"))
               .groupBy("booking_id").agg(F.min("changed_at").alias("taken_back_at")))
    return (credited.select("booking_id", F.col("credited.changed_at").alias("credited_at"))
            .join(refunds, "booking_id", "left"))


def owner_monthly_statements(venues: DataFrame, bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Per owner, currency and month: bookings credited and taken back, their money and the balance."""
    zero = F.lit(0).cast(MONEY)
    owned = (bookings.join(venues.select("venue_id", "owner_id"), "venue_id")
             .select("booking_id", "owner_id", currency_code(F.col("currency")).alias("currency_code"),
                     F.coalesce(F.col("amount").cast(MONEY), zero).alias("amount"),
                     F.coalesce(F.col("payment.fee").cast(MONEY), zero).alias("fee")))
    paid = owned.join(payouts(owned, changes), "booking_id")

    def entry(at: str, back: bool):
        return F.struct(F.col(at).alias("at"), F.lit(back).alias("back"))

    entries = (paid.withColumn("entry", F.explode(F.array(entry("credited_at", False), entry("taken_back_at", True))))
               .where("entry.at is not null"))
    back = F.col("entry.back")

    def total(value, when):
        return F.coalesce(F.sum(F.when(when, value)), zero).cast(MONEY)

    months = entries.groupBy("owner_id", "currency_code", utc_month("entry.at").alias("month")).agg(
        F.count_if(~back).alias("completed"), F.count_if(back).alias("refunded"),
        total(F.col("amount"), ~back).alias("gross"), total(F.col("fee"), ~back).alias("fees"),
        total(F.col("amount") - F.col("fee"), back).alias("taken_back"))
    so_far = Window.partitionBy("owner_id", "currency_code").orderBy("month")
    return (months.withColumn("net", (F.col("gross") - F.col("fees") - F.col("taken_back")).cast(MONEY))
            .withColumn("balance", F.sum("net").over(so_far).cast(MONEY)))
