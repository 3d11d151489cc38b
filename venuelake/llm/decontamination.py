"""Passages of benchmark items in training documents, found by SimHash windows.

A window of a document is as long as the item it may hold.  Windows without a single
shingle of that item can't be similar to it and are never formed, so a window only meets items
that it shares a shingle with, however many others there are.  It gets a
64-bit SimHash; fingerprints cut into one more block than the radius has bits agree in a
block whenever they are within the radius, so a join on blocks misses none of those.  The
weighted similarity of the shingles themselves decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.llm.small_tables import broadcast_if_small

SHINGLE = 5
SIMILARITY = 0.8
# At a similarity of 0.8 fingerprints differ in 13 bits on average, 3 give or take.
RADIUS = 23
BITS = 64


def word_list(text: Column) -> Column:
    """Lower-cased runs of letters and digits; null texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(words: Column) -> Column:
    """Hashes of all runs of five words, in order; null if there are fewer words."""
    return F.when(F.size(words) >= SHINGLE, F.transform(
        F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)),
        lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(SHINGLE)])))


def weighted_shingles(words: Column) -> Column:
    """Distinct shingles with their weights, the letters of their words: long words say more."""
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)), lambda i: F.struct(
            F.xxhash64(*[F.element_at(words, i + k) for k in range(SHINGLE)]).alias("h"),
            sum((F.length(F.element_at(words, i + k)) for k in range(1, SHINGLE)),
                F.length(F.element_at(words, i))).alias("w"))))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + s["w"])


def simhash(shingles: Column) -> Column:
    """Bit b is set if the shingles whose hash has bit b set weigh more than half of all."""
    def balance(once: Column, b: Column) -> Column:
        return F.aggregate(once, F.lit(0), lambda total, s: total + F.when(
            F.getbit(s["h"], b) == 1, s["w"]).otherwise(-s["w"]))

    bits = F.sequence(F.lit(0), F.lit(BITS - 1))
    # The outer transform computes the shingles once, not once for each bit.
    return F.transform(F.array(shingles), lambda once: F.aggregate(
        bits, F.lit(0).cast("long"), lambda number, b: number.bitwiseOR(
            F.call_function("shiftleft", (balance(once, b) > 0).cast("long"), b))))[0]


def hamming_blocks(fingerprint: Column, radius: int = RADIUS) -> Column:
    """``radius`` + 1 blocks of the bits, each a number that also tells which block it is."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) + F.lit(i << 32)
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it holds: ``doc_id``, ``item_id``, ``similarity``
    and ``first_word``, where the most similar window starts.

    A window counts from a weighted shingle similarity of 0.8.  Null texts and texts of fewer
    than five words, items too, hold nothing.  Repeated rows count once; a null ``doc_id`` is
    returned as such.  ``docs`` is read in full once, and then only documents that share a
    shingle with an item.
    """
    # Outer explodes and checkpoints keep Spark from copying costly columns into filters.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    items = (benchmark.select("item_id", word_list(F.col("text")).alias("words")).distinct()
             .where(F.size("words") >= SHINGLE)
             .select("item_id", F.size("words").alias("size"), "words", weighted_shingles(F.col("words")).alias("item")))
    parts = (items.select("item_id", "size", F.posexplode_outer(shingle_hashes(F.col("words"))).alias("item_at", "h"))
             .distinct().checkpoint())
    windows = (docs.select("key", word_list(F.col("text")).alias("words"))
               .select("key", F.posexplode_outer(shingle_hashes(F.col("words"))).alias("at", "h"))
               .join(broadcast_if_small(parts), "h")
               .select("key", "item_id", "size", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start"))
               .distinct().checkpoint())
    by_doc = broadcast_if_small(windows)
    prints = (docs.join(by_doc, "key")
              .select("doc_id", "item_id", "size", "start", F.slice(word_list(F.col("text")), F.col("start") + 1, F.col("size")).alias("words"))
              .where(F.size("words") >= SHINGLE)
              .select("doc_id", "item_id", "start", weighted_shingles(F.col("words")).alias("window"))
              .withColumn("print", simhash(F.col("window"))).checkpoint())
    known = (items.withColumn("item_print", simhash(F.col("item"))).checkpoint()
             .select("item_id", "item", "item_print", F.explode_outer(hamming_blocks(F.col("item_print"))).alias("block")))
    near = (prints.withColumn("block", F.explode_outer(hamming_blocks(F.col("print")))).join(known, ["item_id", "block"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS))
    both = _weight(F.array_intersect("window", "item"))
    return (near.withColumn("similarity", both / (_weight(F.col("window")) + _weight(F.col("item")) - both))
            .where(F.col("similarity") >= SIMILARITY)
            .groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.max_by("start", F.struct("similarity", -F.col("start"))).alias("first_word")))
