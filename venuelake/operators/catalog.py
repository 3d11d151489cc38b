"""The venue catalogue: listing, lookups, city spellings and the public export."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.ids import resolve_numeric_id
from venuelake.functions.percentiles import nearest_rank_summary
from venuelake.functions.text import city_key, clean_spelling


def list_venues(venues: DataFrame, filters: Mapping[str, Any] | None = None,
                limit: int | None = None, offset: int = 0) -> DataFrame:
    """Venues matching every filter, in id order, one page at a time.

    A filter maps a column to a value (equality) or to a list of values
    (membership); comparison is exact and a null cell never matches.  An
    unknown column, or a negative limit or offset, raises ``ValueError``.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    out = venues
    for column, wanted in (filters or {}).items():
        if column not in venues.columns:
            raise ValueError(f"unknown venue column {column!r}")
        if isinstance(wanted, (list, tuple, set, frozenset)):
            values = list(wanted)
            cond = F.col(column).isin(values) if values else F.lit(False)
        else:
            cond = F.col(column) == F.lit(wanted)
        out = out.where(F.coalesce(cond, F.lit(False)))
    out = out.orderBy("venue_id")
    if offset:
        out = out.offset(offset)
    if limit is not None:
        out = out.limit(limit)
    return out


def featured_venues(venues: DataFrame) -> DataFrame:
    """Catalogue rows whose ``is_featured`` is true."""
    return venues.where(F.col("is_featured"))


def venues_by_id(venues: DataFrame, ids: DataFrame, column: str = "venue_id") -> DataFrame:
    """Venues named by a batch of raw id strings, each venue once.

    Raw ids resolve as numeric path segments do: '007' and '+7' give 7, '1.9'
    gives 1, '1e2' gives 100; junk resolves to nothing.
    """
    resolved = (ids.select(resolve_numeric_id(F.col(column).cast("string")).alias("venue_id"))
                .where(F.col("venue_id").isNotNull()))
    return venues.join(resolved, "venue_id", "left_semi")


def _canonical_spellings(venues: DataFrame) -> DataFrame:
    """Per city key, the most frequent cleaned spelling (ties to the smallest)."""
    spelled = (venues.select(clean_spelling(F.col("city")).alias("spelling"))
               .where(F.col("spelling").isNotNull())
               .withColumn("city_key", F.lower("spelling"))
               .groupBy("city_key", "spelling").agg(F.count(F.lit(1)).alias("n")))
    best = Window.partitionBy("city_key").orderBy(F.desc("n"), F.asc("spelling"))
    return (spelled.withColumn("_rn", F.row_number().over(best))
            .where(F.col("_rn") == 1).select("city_key", F.col("spelling").alias("city_clean")))


def standardize_venue_cities(venues: DataFrame) -> DataFrame:
    """One row per venue: the stored city and its group's canonical spelling.

    Spellings are grouped by NFC, trimmed, space-collapsed, lower-cased key;
    the canonical form is the group's most frequent cleaned spelling.
    """
    keyed = venues.select("venue_id", F.col("city").alias("city_raw"),
                          city_key(F.col("city")).alias("city_key"))
    return (keyed.join(_canonical_spellings(venues), "city_key", "left")
            .select("venue_id", "city_raw", "city_clean"))


def venue_catalogue_export(venues: DataFrame) -> DataFrame:
    """Public catalogue rows, with the city replaced by its canonical spelling."""
    clean = standardize_venue_cities(venues).select("venue_id", "city_clean")
    return (venues.join(clean, "venue_id", "left")
            .select("venue_id", "name", F.col("city_clean").alias("city"), "category",
                    "capacity", "price_per_hour", "is_featured", "amenities",
                    "description"))


def write_catalogue_export(export: DataFrame, path: str) -> None:
    """Write JSON lines, one folder per city; the previous export is replaced whole.

    Range partitioning by (city, venue id) lets each task write few city
    folders while a very large city is still split over several tasks.
    """
    (export.withColumn("city_folder", F.col("city"))
     .repartitionByRange("city_folder", "venue_id")
     .write.mode("overwrite").partitionBy("city_folder").json(path))


def category_price_bands(venues: DataFrame) -> DataFrame:
    """Per category and city key: priced venues and nearest-rank quartiles of the hourly price.

    Owners and the sales team use the bands to position a listing's price
    against comparable venues.  Venues without a price are left out.
    """
    priced = (venues.where(F.col("price_per_hour").isNotNull())
              .select("category", city_key(F.col("city")).alias("city_key"),
                      F.col("price_per_hour").alias("price")))
    bands = nearest_rank_summary(priced, ["category", "city_key"], "price",
                                 {"p25_price": 25, "p50_price": 50, "p75_price": 75},
                                 extra=True)
    return bands.select("category", "city_key", F.col("n").alias("venues"),
                        F.col("min").alias("min_price"), "p25_price", "p50_price",
                        "p75_price", F.col("max").alias("max_price"))
