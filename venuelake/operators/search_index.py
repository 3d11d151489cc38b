"""Full-text search over the venue catalogue: an inverted index with BM25 weights, and its answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.text import city_key, nfc

# Rows of one word are dealt to this many tasks by venue, as a common word is in most venues.
SPREAD = 16
# BM25: how fast repeated words stop counting, and how much long texts are marked down.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def words_of(text: Column) -> Column:
    """Runs of letters, marks and numbers of a text, lower-cased and in NFC."""
    return F.filter(F.split(nfc(F.lower(text)), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _part(venue_id: str = "venue_id") -> Column:
    return F.pmod(F.xxhash64(venue_id), F.lit(SPREAD)).cast("int")


def _in_all_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))


def venue_search_index(venues: DataFrame) -> DataFrame:
    """One row per word and venue that has it: ``occurrences`` and the BM25 ``weight``.

    A venue's text is its name, city, category, amenities and description.  Words are neither
    stemmed nor left out.
    """
    text = F.concat_ws(" ", "name", "city", "category", "amenities", "description")
    venues = venues.select("venue_id", words_of(text).alias("words")).checkpoint()  # read three times below
    size = F.size("words")
    count, mean = venues.agg(F.count(F.lit(1)), F.avg(size)).first()
    found = (venues.select("venue_id", size.alias("length"), F.explode("words").alias("word"))
             .groupBy("word", "venue_id").agg(F.count(F.lit(1)).alias("occurrences"), F.first("length").alias("length")))
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.lit(count) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = (1 - LENGTH_SHARE) + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0)
    weight = rarity * F.col("occurrences") * (SATURATION + 1) / (F.col("occurrences") + SATURATION * length)
    # Never broadcast: Spark judges the size of both sides by the compressed venues, not by their words.
    return (found.withColumn("part", _part()).join(_in_all_parts(holders).hint("merge"), ["word", "part"])
            .select("word", "venue_id", "occurrences", weight.alias("weight")))


def write_search_index(index: DataFrame, path: str) -> None:
    """Write the index in the order of its words, so that readers of a few words skip most of it."""
    index.repartitionByRange("word", "venue_id").sortWithinPartitions("word", "venue_id").write.parquet(path)


def search_results(venues: DataFrame, index: DataFrame, searches: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` most relevant venues of each search and the number of all ``matches``.

    ``searches`` has distinct rows of ``term`` and ``city``, null for anywhere.  A venue matches if it
    has a word of the term and lies in the city; ``score`` adds up the weights of those words.  A
    search that finds nothing has one row without a venue.

    Each venue stands in the index once for its city and once for searches of all cities, so a
    search for a city never meets the venues of others.
    """
    wanted = (searches.select("term", "city", F.explode(F.array_distinct(words_of(F.col("term")))).alias("word"))
              .withColumn("scope", F.coalesce(F.concat(F.lit("="), "city"), F.lit(""))))
    places = venues.select("venue_id", F.array_compact(F.array(
        F.lit(""), F.concat(F.lit("="), city_key(F.col("city"))))).alias("scopes"))
    listed = (index.join(places, "venue_id")
              .select("word", "venue_id", "weight", _part().alias("part"), F.explode("scopes").alias("scope")))
    scores = (_in_all_parts(wanted).join(listed, ["word", "scope", "part"])
              .groupBy("term", "city", "part", "venue_id").agg(F.round(F.sum("weight"), 6).alias("score")))
    # The best of each part first, so that no task sorts all venues of a common word.
    best = [F.desc("score"), F.asc("venue_id")]
    in_part = Window.partitionBy("term", "city", "part")
    top = (scores.withColumns({"place": F.row_number().over(in_part.orderBy(*best)), "found": F.count(F.lit(1)).over(in_part)})
           .where(F.col("place") <= limit))
    search = Window.partitionBy("term", "city")
    top = (top.withColumns({"rank": F.row_number().over(search.orderBy(*best)),
                            "matches": F.sum(F.when(F.col("place") == 1, F.col("found"))).over(search)})
           .where(F.col("rank") <= limit)
           .select(F.col("term").alias("t"), F.col("city").alias("c"), "rank", "venue_id", "score", "matches"))
    same = (F.col("term") == F.col("t")) & F.col("city").eqNullSafe(F.col("c"))
    return (searches.join(top, same, "left")
            .select("term", "city", "rank", "venue_id", "score", F.coalesce("matches", F.lit(0).cast("long")).alias("matches")))
