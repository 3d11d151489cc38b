"""Passages that documents share, from a sparse suffix array over the corpus.

Only suffixes at minimisers are kept: the position with the smallest hash of eight words in
each stretch of 50 words, which is the same wherever the stretch occurs.  Those whose eight
words occur in another text are sorted by the words that follow, neighbours are compared,
and matches are extended to the right and to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.llm.word_hashes import mixed, shingles, word_hashes
from venuelake.session import scratch_path

LEAST = 50  # words in a passage
SEED = 8  # words hashed at a minimiser
TEXTS = "doc_id long, row_id long, text_id long, n_words long, seeds array<long>"
SUFFIXES = "seed long, after binary, before binary, text_id long, at long"
MATCHES = "text_id long, first_word long, end_word long, edge boolean, seed long, after binary, before binary, at long"


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` values in a row, in a logarithmic number of steps."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return pick(values[:len(values) - rest], values[rest:])


def minimisers(seeds: np.ndarray) -> np.ndarray:
    """Positions that hold the smallest hash of some stretch of ``LEAST`` words.

    A stretch's smallest hash never exceeds a hash inside it, so a position is chosen if the
    largest minimum of the stretches over it equals its own hash.
    """
    width = LEAST - SEED + 1
    if len(seeds) < width:
        return np.empty(0, "i8")
    low = np.pad(_sliding(np.minimum, seeds, width), width - 1)
    at = np.flatnonzero(seeds == _sliding(np.maximum, low, width))
    # A word repeated over and over gives the same seed at one position after another; every 16th
    # and the last will do, as matches are extended further than that.
    new = np.append(True, (seeds[at][1:] != seeds[at][:-1]) | (np.diff(at) > 1))
    place = np.arange(len(at))
    return at[((place - np.maximum.accumulate(np.where(new, place, 0))) % 16 == 0) | np.append(new[1:], True)]


def _text_id(words: np.ndarray) -> int:
    """Hash of all words in their order; 0 without any."""
    placed = mixed(words ^ mixed(np.arange(1, len(words) + 1, dtype="u8")))
    return int(placed.sum(dtype="u8", keepdims=True).view("i8")[0])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, found = [], [], []
        for words in word_hashes(batch["text"].to_pylist()):
            seeds = shingles(words, SEED)
            ids.append(_text_id(words))
            sizes.append(len(words))
            found.append(np.unique(seeds[minimisers(seeds)]).view("i8") if len(words) >= LEAST else [])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_id"], pa.array(ids, "int64"), pa.array(sizes, "int64"), pa.array(found, pa.list_(pa.int64()))],
            ["doc_id", "row_id", "text_id", "n_words", "seeds"])


def _suffixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffixes at the shared seeds of each text, with the words on either side as 32-bit hashes."""
    for frame in frames:
        rows = []
        for text_id, shared, words in zip(frame["text_id"], frame["shared"], word_hashes(frame["text"])):
            seeds = shingles(words, SEED)
            at = minimisers(seeds)
            short = (words >> np.uint64(32)).astype(">u4")
            back = short[::-1]
            for i in at[np.isin(seeds[at].view("i8"), shared)].tolist():
                rows.append((int(seeds[i].view("i8")), short[i + SEED:i + SEED + LEAST].tobytes(),
                             back[len(words) - i:len(words) - i + LEAST].tobytes(), text_id, i))
        yield pd.DataFrame(rows, columns=["seed", "after", "before", "text_id", "at"], dtype=object)


def _common(one: bytes, two: bytes) -> int:
    """Number of leading words that agree."""
    size = min(len(one), len(two)) // 4
    if one[:4 * size] == two[:4 * size]:
        return size
    return int(np.argmax(np.frombuffer(one, "<u4", size) != np.frombuffer(two, "<u4", size)))


class _Suffix:
    """A suffix and how many words on either side of its seed another text shares."""

    __slots__ = ("row", "left", "right")

    def __init__(self, row) -> None:
        self.row, self.left, self.right = row, -1, -1

    def compare(self, other: _Suffix) -> None:
        right, left = _common(self.row.after, other.row.after), _common(self.row.before, other.row.before)
        if left + SEED + right >= LEAST:
            for suffix in (self, other):
                suffix.left, suffix.right = max(left, suffix.left), max(right, suffix.right)


def _neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Matches of sorted suffixes with the last one before and the first one after of another text.

    A task's first and last suffixes are edges, up to the first of another text: what they
    match may lie in another task.
    """
    columns = ["text_id", "first_word", "end_word", "edge", "seed", "after", "before", "at"]
    out: list[tuple] = []

    def edges(suffixes: list[_Suffix]) -> None:
        out.extend((r.text_id, None, None, True, r.seed, r.after, r.before, r.at) for r in (s.row for s in suffixes))

    def matches(suffixes: list[_Suffix]) -> None:
        out.extend((s.row.text_id, s.row.at - s.left, s.row.at + SEED + s.right, False, None, None, None, None)
                   for s in suffixes if s.left >= 0)

    before: list[_Suffix] = []  # the last suffix of another text at the same seed, if any
    run: list[_Suffix] = []  # suffixes in a row of one text at one seed
    first = True
    for frame in frames:
        for suffix in map(_Suffix, frame.itertuples(index=False)):
            row = suffix.row
            if run and (row.seed, row.text_id) != (run[0].row.seed, run[0].row.text_id):
                if first:
                    edges([*run, suffix])
                    first = False
                matches(before)
                before = run[-1:] if row.seed == run[0].row.seed else []
                for earlier in run[:-1] if before else []:
                    earlier.compare(suffix)
                matches(run[:len(run) - len(before)])
                run = []
            run.append(suffix)
            for other in before:
                suffix.compare(other)
        yield pd.DataFrame(out, columns=columns, dtype=object)
        out.clear()
    edges(before + run)
    matches(before + run)
    yield pd.DataFrame(out, columns=columns, dtype=object)


def _merged(spans: pd.Series) -> pd.Series:
    def join(pairs) -> list[list[int]]:
        out: list[list[int]] = []
        for start, end in sorted((int(a), int(b)) for a, b in pairs):
            if out and start <= out[-1][1]:
                out[-1][1] = max(out[-1][1], end)
            else:
                out.append([start, end])
        return out
    return spans.map(join)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents with a passage of 50 words or more that another document holds too.

    Returns ``doc_id``, ``n_words``, ``repeated_words`` and ``spans``, pairs of the first word and the
    word after the last, merged where they overlap.  Words are cut at ASCII white space with A-Z
    lower-cased.  All of a text that occurs in several rows is repeated.  Null and short texts
    have no passages.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("row_id", F.xxhash64("doc_id", "text"))  # an id may be null or stand on several texts
    folder = scratch_path(spark, "seeds")
    docs.mapInArrow(_texts, TEXTS).write.parquet(folder)
    texts = spark.read.schema(TEXTS).parquet(folder)
    seeds = texts.select("text_id", F.explode("seeds").alias("seed"))
    shared = (seeds.groupBy("seed").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b"))
              .where("a < b").select("seed").checkpoint())
    one = texts.groupBy("text_id").agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies"))
    wanted = (seeds.distinct().join(shared, "seed").groupBy("text_id")
              .agg(F.collect_list("seed").alias("shared")).join(one, "text_id")
              .select("row_id", "text_id", "shared").checkpoint())
    # Lists of seeds may be long, so texts meet them by a shuffle at every size.
    suffixes = docs.join(wanted.hint("merge"), "row_id").mapInPandas(_suffixes, SUFFIXES)
    order = ["seed", "after", "before", "text_id", "at"]
    matches = (suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInPandas(_neighbours, MATCHES).checkpoint())
    # Neighbours that a cut between tasks parted.
    edges = (matches.where("edge").select(*order).coalesce(1).sortWithinPartitions(*order)
             .mapInPandas(_neighbours, MATCHES))
    merge = F.pandas_udf(lambda s: _merged(s.map(lambda x: [(p["a"], p["b"]) for p in x])), "array<array<long>>")
    found = (matches.unionByName(edges).where("not edge").groupBy("text_id")
             .agg(F.collect_set(F.struct(F.col("first_word").alias("a"), F.col("end_word").alias("b"))).alias("s"))
             .select("text_id", merge("s").alias("spans")))
    whole = F.array(F.array(F.lit(0).cast("long"), F.col("n_words")))
    spans = F.when((F.col("copies") > 1) & (F.col("n_words") >= LEAST), whole).otherwise(F.col("spans"))
    return (texts.select("doc_id", "text_id", "n_words").join(one.select("text_id", "copies"), "text_id")
            .join(found, "text_id", "left").withColumn("spans", spans).where("spans is not null")
            .select("doc_id", "n_words", F.aggregate(
                "spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0]).alias("repeated_words"), "spans"))
