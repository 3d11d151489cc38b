"""What visitors search for and where traffic comes from, read from viewed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.ids import VENUE_PAGE_PATTERN, venue_page_id
from venuelake.functions.text import city_key, collapse_space, nfc
from venuelake.functions.time import utc_day
from venuelake.functions.urls import first_param, query_params, query_part

def _zero():
    return F.lit(0).cast("bigint")


def normalise_term(col: F.Column) -> F.Column:
    """NFC, trimmed, space-collapsed and lower-cased; empty gives null."""
    cleaned = F.lower(collapse_space(nfc(col)))
    return F.when(cleaned != "", cleaned)


def searches(page_views: DataFrame) -> DataFrame:
    """Search page views with their normalised ``term`` and ``city`` (null when absent)."""
    rows = page_views.where(F.col("page").startswith("/search?"))
    params = query_params(query_part(F.col("page")))
    with_params = rows.withColumn("_params", params)
    return (with_params
            .withColumn("term", normalise_term(first_param(F.col("_params"), "q")))
            .withColumn("city", normalise_term(first_param(F.col("_params"), "city")))
            .drop("_params"))


def search_terms_report(page_views: DataFrame) -> DataFrame:
    """Per normalised (term, city): searches and distinct sessions."""
    return searches(page_views).groupBy("term", "city").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("session_id").alias("sessions"))


def search_city_demand(venues: DataFrame, page_views: DataFrame) -> DataFrame:
    """Per city key: searches naming it, listed venues, and searches per venue."""
    demand = (searches(page_views).where(F.col("city").isNotNull())
              .groupBy(F.col("city").alias("city_key"))
              .agg(F.count(F.lit(1)).alias("searches")))
    supply = (venues.select(city_key(F.col("city")).alias("city_key"))
              .where(F.col("city_key").isNotNull())
              .groupBy("city_key").agg(F.count(F.lit(1)).alias("venues")))
    joined = demand.join(supply, "city_key", "full")
    return joined.select(
        "city_key", F.coalesce("searches", _zero()).alias("searches"),
        F.coalesce("venues", _zero()).alias("venues"),
        F.when(F.col("venues") > 0,
               (F.coalesce("searches", _zero()) / F.col("venues")).cast("double"))
        .alias("searches_per_venue"))


def referred_views(page_views: DataFrame) -> DataFrame:
    """Views whose page carries a 'ref' or 'utm_source' parameter, with ``source`` and ``medium``."""
    params = query_params(query_part(F.col("page")), form=False)
    rows = page_views.withColumn("_params", params)
    utm_source = first_param(F.col("_params"), "utm_source")
    ref = first_param(F.col("_params"), "ref")
    return (rows.withColumn("source", F.lower(F.coalesce(utm_source, ref)))
            .withColumn("medium", F.lower(first_param(F.col("_params"), "utm_medium")))
            .where(F.col("source").isNotNull()).drop("_params"))


def referral_sources(page_views: DataFrame) -> DataFrame:
    """Views carrying 'ref' or 'utm_source' parameters, by source and medium."""
    tagged = referred_views(page_views)
    path = F.substring_index(F.col("page"), "?", 1)
    return tagged.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("view_count"),
        F.count_if(path.rlike(VENUE_PAGE_PATTERN)).alias("venue_views"))


def booking_attribution(page_views: DataFrame, bookings: DataFrame, hours: int = 720) -> DataFrame:
    """The referrals that brought each booking's customer to the site in the ``hours`` before.

    A signed-out view belongs to every user that its session has ever signed in.  Views and
    bookings meet in blocks of ``hours``, so a customer's bookings are only compared with views of
    the same two blocks.  Bookings without a referral have 0 ``touches``.
    """
    touches = referred_views(page_views).select("view_id", "ts", "user_id", "session_id", "source", "medium")
    members = (page_views.where("user_id is not null and session_id != ''")
               .select("session_id", F.col("user_id").alias("member")).distinct())
    signed_out = (touches.where("user_id is null and session_id != ''").join(members, "session_id")
                  .withColumn("user_id", F.col("member")).drop("member"))
    span = hours * 3_600_000_000
    touches = (touches.where("user_id is not null").unionByName(signed_out)
               .withColumn("block", F.floor(F.unix_micros("ts") / span)))
    block = F.floor(F.unix_micros("created_at") / span)
    booked = bookings.select("booking_id", "user_id", "created_at", F.explode(F.array(block - 1, block)).alias("block"))
    age = F.unix_micros("created_at") - F.unix_micros("ts")
    found = (booked.join(touches, ["user_id", "block"]).where(age.between(0, span)).groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("touches"), F.min(F.struct("ts", "view_id", "source")).alias("first"),
        F.max(F.struct("ts", "view_id", "source", "medium")).alias("last")))
    return bookings.select("booking_id").join(found, "booking_id", "left").select(
        "booking_id", F.coalesce("touches", _zero()).alias("touches"), F.col("first.source").alias("first_source"),
        "last.view_id", F.col("last.ts").alias("touch_at"), "last.source", "last.medium")


def lenient_venue_id(page: F.Column) -> F.Column:
    """Venue id under the lenient rule: case, host, query, fragment, trailing '/' and '/reviews' ignored."""
    p = F.lower(page)
    p = F.regexp_replace(p, r"^https?://[^/]*", "")
    p = F.regexp_replace(p, r"(?s)[?#].*", "")
    p = F.regexp_replace(p, r"/+$", "")
    p = F.regexp_replace(p, r"/reviews$", "")
    return venue_page_id(p)


def unattributed_page_views(venues: DataFrame, page_views: DataFrame) -> DataFrame:
    """Views credited to no catalogue venue, by reason, and those a lenient rule would recover.

    Views are first counted per (page is empty, exact id, lenient id), so the
    lookups against the catalogue see one row per distinct id combination.
    """
    counted = (page_views.groupBy(
        (F.col("page") == "").alias("_empty"),
        venue_page_id(F.col("page")).alias("_exact"),
        lenient_venue_id(F.col("page")).alias("_lenient"))
        .agg(F.count(F.lit(1)).alias("view_count")))
    ids = venues.select("venue_id")
    marked = (counted
              .join(ids.withColumnRenamed("venue_id", "_exact")
                    .withColumn("_exact_known", F.lit(True)), "_exact", "left")
              .join(ids.withColumnRenamed("venue_id", "_lenient")
                    .withColumn("_lenient_known", F.lit(True)), "_lenient", "left")
              .where(F.col("_exact_known").isNull()))
    reason = (F.when(F.col("_empty"), "empty")
              .when(F.col("_exact").isNotNull(), "unknown_venue")
              .when(F.col("_lenient_known").isNotNull(), "variant")
              .otherwise("other"))
    return (marked.select(reason.alias("reason"),
                          F.when(reason == "variant", F.col("_lenient")).alias("venue_id"),
                          "view_count")
            .groupBy("reason", "venue_id").agg(F.sum("view_count").alias("view_count")))


def search_to_booking_conversion(venues: DataFrame, page_views: DataFrame,
                                 bookings: DataFrame, within_days: int = 7) -> DataFrame:
    """Per searched city: signed-in searchers, and those who booked a venue of that city
    within ``within_days`` days (168 hours for a week) after one of their searches.

    Searches are reduced to each (user, city, UTC day)'s first and last search
    time, and each booking is matched against the search days from
    ``within_days`` before its own day, by an equi-join on (user, city, day),
    so a user's searches are never paired with all of their bookings.
    """
    found = (searches(page_views)
             .where(F.col("user_id").isNotNull() & F.col("city").isNotNull())
             .select("user_id", F.col("city").alias("city_key"), "ts"))
    search_days = (found.groupBy("user_id", "city_key", utc_day("ts").alias("day"))
                   .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    span = F.expr(f"INTERVAL {within_days * 24} HOURS")
    booked = (bookings.select("user_id", "venue_id", "created_at")
              .join(venues.select("venue_id", city_key(F.col("city")).alias("city_key")),
                    "venue_id")
              .where(F.col("city_key").isNotNull())
              .withColumn("_booked_day", utc_day("created_at"))
              .withColumn("day", F.explode(F.sequence(
                  F.date_sub("_booked_day", within_days), F.col("_booked_day")))))
    matched = (booked.join(search_days, ["user_id", "city_key", "day"])
               .where(F.when(F.col("day") == F.col("_booked_day"),
                             F.col("first_ts") <= F.col("created_at"))
                      .otherwise(F.col("last_ts") >= F.col("created_at") - span)))
    converted = (matched.select("city_key", "user_id").distinct()
                 .groupBy("city_key").agg(F.count(F.lit(1)).alias("converted_searchers")))
    searched = found.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("user_id").alias("searchers"))
    return (searched.join(converted, "city_key", "left")
            .select("city_key", "searches", "searchers",
                    F.coalesce("converted_searchers", _zero()).alias("converted_searchers"))
            .withColumn("conversion_rate",
                        (F.col("converted_searchers") / F.col("searchers")).cast("double")))
