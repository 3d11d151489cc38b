"""Removal of lines that many documents repeat, such as menus, footers and licence notes.

Documents are taken in batches, those with the largest ids first.  Runs, sorted by the hash of a
line, hold how many documents of earlier batches have it and the largest id among them.  A new
batch is merged against the runs, leaves out the lines already known to be frequent and adds a
run of its own; two runs of one level are compacted to one of the next.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.llm.small_tables import broadcast_if_small
from venuelake.session import scratch_path

BLANKS = " \t\n\x0b\x0c\r"
BATCHES = 4


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(BLANKS))
    # The quick way is the same for plain ASCII.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def long_lines(lines: Column, least_chars: int) -> Column:
    """Place and 64-bit hash of each line whose key has ``least_chars`` or more."""
    bare = F.transform(lines, lambda x, i: F.struct(i.alias("at"), F.btrim(x, F.lit(BLANKS)).alias("line")))
    return F.transform(F.filter(bare, lambda x: F.length(x["line"]) >= least_chars),
                       lambda x: F.struct(x["at"].alias("at"), F.xxhash64(line_key(x["line"])).alias("h")))


class LineRuns:
    """Sorted runs of lines: ``h``, ``docs`` that have it and the ``last`` of their ids."""

    def __init__(self, spark, least_docs: int):
        self.spark, self.least_docs, self.runs = spark, least_docs, []

    def add(self, batch: DataFrame) -> None:
        """Add a batch of ``doc_id`` and hashes ``h``, one row for each document and line.

        Batches come with falling ids, so a line that is frequent by now has its last document.
        """
        own = batch.groupBy("h").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last"))
        for _, run in self.runs:
            known = run.where(F.col("docs") >= self.least_docs).select("h")
            own = own.join(known.hint("merge"), "h", "left_anti")
        self._store(0, own)
        while len(self.runs) > 1 and self.runs[-1][0] == self.runs[-2][0]:
            (level, one), (_, two) = self.runs.pop(), self.runs.pop()
            self._store(level + 1, self._merged([one, two]))

    def frequent(self) -> DataFrame:
        """Lines that ``least_docs`` documents or more have, with the ``last`` of those."""
        return self._merged([run for _, run in self.runs]).where(F.col("docs") >= self.least_docs).select("h", "last")

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("h").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def _store(self, level: int, run: DataFrame) -> None:
        path = scratch_path(self.spark, f"line-run-{level}")
        run.sortWithinPartitions("h").write.parquet(path)
        self.runs.append((level, self.spark.read.schema(run.schema).parquet(path)))


def _without(lines: Column, dropped: Column) -> Column:
    """Lines but those at the sorted places ``dropped``: the stretches between them."""
    cuts = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(dropped) + 1), lambda i: F.slice(
        lines, F.get(cuts, i - 1) + 2, F.get(cuts, i) - F.get(cuts, i - 1) - 1)))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the ``text`` that stays, for every row of ``docs``.

    A line of ``least_chars`` or more whose key ``least_docs`` documents have stays only in the one
    with the largest ``doc_id``, there in all its copies.  Null and empty texts are one empty line.
    Each row is a document; of rows that share the largest id, all keep the line.  Null ids come
    before all others.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / BATCHES for i in range(1, BATCHES)])).first()[0] or []
    batch = reduce(lambda a, b: a + b, [F.coalesce(F.col("doc_id") <= c, F.lit(True)).cast("int") for c in cuts], F.lit(0))
    found = (docs.select("doc_id", F.xxhash64("text").alias("text_id"), batch.alias("batch"),
                         long_lines(F.split("text", "\n"), least_chars).alias("lines")).where(F.size("lines") > 0))
    path = scratch_path(spark, "lines")
    found.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(found.schema).parquet(path)

    runs = LineRuns(spark, least_docs)
    for i in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == i).select("doc_id", F.explode(F.array_distinct("lines.h")).alias("h")))
    frequent = broadcast_if_small(runs.frequent().checkpoint())
    drops = (lines.select("doc_id", "text_id", F.inline("lines")).join(frequent, "h")
             .where(~F.col("doc_id").eqNullSafe(F.col("last")))
             .groupBy(F.col("doc_id").alias("id"), F.col("text_id").alias("t"))
             .agg(F.sort_array(F.collect_set("at")).alias("dropped")))
    split = F.split("text", "\n")
    return (docs.join(drops, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("t")), "left")
            .select("doc_id", F.size(split).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(_without(split, F.col("dropped")), "\n")).alias("text")))
