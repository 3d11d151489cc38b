"""Price periods of venues, and how well each price sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def venue_price_history(history: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row per venue and period of one price, with the bookings made at it.

    ``history`` has every version of every venue.  A period starts where the price differs from the
    version before; no price is a price like any other.  ``booking_share`` is the period's share of
    all bookings of the venue.
    """
    versions = history.select("venue_id", "version", "valid_from", "price_per_hour")
    # The version before comes by a join, so that a venue with very many versions is no single task.
    before = versions.select("venue_id", (F.col("version") + 1).alias("version"), F.col("price_per_hour").alias("old"),
                             F.lit(True).alias("has_old"))
    starts = (versions.join(before, ["venue_id", "version"], "left")
              .where(F.col("has_old").isNull() | ~F.col("price_per_hour").eqNullSafe(F.col("old"))))
    venue = Window.partitionBy("venue_id").orderBy("version")
    periods = starts.select("venue_id", (F.row_number().over(venue) - 1).cast("int").alias("period"), "price_per_hour",
                            "valid_from", F.lead("valid_from").over(venue).alias("valid_to"))
    sold = (bookings.select("venue_id", "created_at").join(periods, "venue_id")
            .where((F.col("valid_from").isNull() | (F.col("created_at") >= F.col("valid_from")))
                   & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))))
            .groupBy("venue_id", "period").agg(F.count(F.lit(1)).alias("bookings")))
    counted = (periods.join(sold, ["venue_id", "period"], "left")
               .withColumn("bookings", F.coalesce("bookings", F.lit(0).cast("long"))))
    total = F.sum("bookings").over(Window.partitionBy("venue_id"))
    return counted.withColumn("booking_share", F.when(total > 0, F.col("bookings") / total))
