"""Catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelake.operators import catalog, search, search_index, stats
from venuelake.plans.inputs import page_views, tables
from venuelake.session import scratch_path

# The listing used by the home page's "villas and lofts, featured" shelf.
LISTING_FILTERS = {"category": ["villa", "loft"], "is_featured": True}
LISTING_LIMIT = 25
LISTING_OFFSET = 10


def list_venues(spark: SparkSession, base: str) -> DataFrame:
    return catalog.list_venues(tables(spark, base).venues, LISTING_FILTERS,
                               limit=LISTING_LIMIT, offset=LISTING_OFFSET)


def featured_venues(spark: SparkSession, base: str) -> DataFrame:
    return catalog.featured_venues(tables(spark, base).venues)


def venues_by_owner(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return stats.venues_by_owner(t.users, t.venues)


def standardize_venue_cities(spark: SparkSession, base: str) -> DataFrame:
    return catalog.standardize_venue_cities(tables(spark, base).venues)


def category_price_bands(spark: SparkSession, base: str) -> DataFrame:
    return catalog.category_price_bands(tables(spark, base).venues)


def export_venue_catalogue(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the public catalogue as JSON lines per city and return the exported rows."""
    export = catalog.venue_catalogue_export(tables(spark, base).venues)
    target = path or scratch_path(spark, "venue_catalogue_export")
    catalog.write_catalogue_export(export, target)
    return spark.read.schema(export.schema).json(target).drop("city_folder")


def venue_search_index(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the catalogue's full-text index to a new folder and return it."""
    index = search_index.venue_search_index(tables(spark, base).venues)
    target = path or scratch_path(spark, "venue_search_index")
    search_index.write_search_index(index, target)
    return spark.read.schema(index.schema).parquet(target)


def search_results(spark: SparkSession, base: str) -> DataFrame:
    """What every search that visitors made finds in the catalogue of today."""
    made = (search.searches(page_views(spark, base)).where("term is not null")
            .select("term", "city").distinct().checkpoint())
    return search_index.search_results(tables(spark, base).venues, venue_search_index(spark, base), made)
