"""Components of documents whose shingle sets overlap by a given share or more.

Two sets that alike differ in few shingles.  With the shingles of both in the order of their
hashes, those few can't break up every run of shingles that both hold, so sets without a run
in common are never compared.  Large sets are cut into ranges of the hash instead, of which those
few can't touch all.  Sets connected by a run or range form bins; inside a bin a
T-occurrence search (DivideSkip) finds the links: it merges a set's short inverted lists,
probes the long ones for the documents still in the running, and keeps those with enough
overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.llm.small_tables import broadcast_if_small
from venuelake.llm.word_hashes import distinct, mixed, shingles, word_hashes
from venuelake.operators.graph import connected_components
from venuelake.session import scratch_path

BIN_SHINGLES = 1_000_000  # shingles that one task searches at a time
LONGEST_RUN = 5
FIRST = 200  # shingles of a set, in the order of their hashes, whose runs are looked at
RANGES_FROM = 86  # percent at which a range holds six shingles on average
SET_SCHEMA = "doc_id long, n_shingles long, set_id long, runs array<long>"


def _set_id(values: np.ndarray) -> int:
    total = mixed(values).sum(dtype="u8", keepdims=True) + np.uint64(len(values))
    return int(mixed(total).view("i8")[0])


@lru_cache(maxsize=100_000)
def _run_lengths(size: int, percent: int) -> tuple[int, ...]:
    """Lengths of the runs that a set of ``size`` shares with each different set it links to.

    If the two hold u shingles together, they differ in d = (100 - percent) u / 100 at most,
    which part the other u - d into d + 1 runs, so one has (u - d) / (d + 1) or more.
    """
    lengths = set()
    for union in range(size, 100 * size // percent + 1):
        differ = (100 - percent) * union // 100
        if differ:
            lengths.add(min(LONGEST_RUN, -(-(union - differ) // (differ + 1))))
    return tuple(lengths)


@lru_cache(maxsize=4)
def _size_classes(percent: int) -> np.ndarray:
    """Least size of each class; sets that link are in one class or in two that follow each other."""
    sizes = [1]
    while sizes[-1] < 2 ** 40:
        sizes.append(100 * sizes[-1] // percent + 1)
    return np.array(sizes)


def _part_hashes(values: np.ndarray, percent: int) -> list[np.ndarray]:
    """Hashes of a large set's shingles in equal ranges of the hash.

    Sets that link differ in d shingles at most, so of more than d ranges some are the same in both.
    There are enough ranges to leave out those of one or two shingles, which unrelated texts may
    share; if a set has too many of these, they count too.
    """
    classes, out = _size_classes(percent), []
    own = int(np.searchsorted(classes, len(values), "right")) - 1
    for smaller in (own, own - 1):  # the class of the smaller of two sets
        differ = (100 - percent) * (100 * (int(classes[smaller + 1]) - 1) // percent) // 100
        ranges = differ + 1 + max(3, differ // 10)
        part = ((values >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        start = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        size = np.diff(np.append(start, len(values)))
        keys = mixed(np.add.reduceat(mixed(values), start) + mixed(part[start] + np.uint64(smaller << 40)))
        if ranges - (size > 2).sum() < ranges - differ:
            keys = keys[size > 2]
        elif ranges - len(start) >= ranges - differ:
            keys = np.append(keys, mixed(np.array([smaller], "u8")))
        out.append(keys)
    return out


def candidate_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which sets that link have one in common, from a set's sorted shingles.

    Sets of up to ``FIRST`` shingles, and larger ones that may link to such, use runs.  Larger ones
    use ranges of the hash if these hold enough shingles.  At a low ``percent`` they don't; then large
    sets use the runs of their first ``FIRST`` shingles, which miss a link less than once in 10^12.
    """
    by_range = len(values) > FIRST and percent >= RANGES_FROM
    keys = _part_hashes(values, percent) if by_range else []
    if not by_range or percent * len(values) <= 100 * FIRST:
        keys += [shingles(values[:FIRST], length) for length in _run_lengths(len(values), percent)]
    return np.concatenate(keys or [values[:0]]).view("i8")


def _sets(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, runs = [], [], []
            for text in word_hashes(batch["text"].to_pylist()):
                values = distinct(shingles(text, words))
                sizes.append(len(values))
                ids.append(_set_id(values))
                runs.append(candidate_keys(values, percent))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast("int64"), pa.array(sizes, "int64"), pa.array(ids, "int64"),
                 pa.array(runs, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "runs"])
    return sets


def find_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that span the components of the sets (sorted, distinct shingles; none empty).

    DivideSkip: a partner of a set of n is in T = percent n / 100 of its inverted lists at least.  The L longest lists are left aside, so a partner is in T - L of the others.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    owner, ends = owner[order], np.append(np.flatnonzero(np.diff(every[order])) + 1, len(every))
    starts = np.append(0, ends[:-1])
    list_of = np.empty(len(every), "i8")
    list_of[order] = np.repeat(np.arange(len(ends)), ends - starts)
    root = np.arange(len(sets))
    links = []
    for q, (begin, size) in enumerate(zip(np.cumsum(sizes) - sizes, sizes)):
        need = -(-percent * size // 100)
        lists = list_of[begin:begin + size]
        lengths = ends[lists] - starts[lists]
        if (lengths > 1).sum() < need:
            continue
        lists = lists[np.argsort(lengths, kind="stable")]
        aside = int(need / (0.05 * np.log2(lengths.max()) + 1))
        short, long = lists[:size - aside], lists[size - aside:]
        merged = np.concatenate([owner[starts[i]:ends[i]] for i in short[ends[short] - starts[short] > 1]] or [owner[:0]])
        if len(merged) > len(sets):
            count = np.bincount(merged, minlength=len(sets))
            found = np.flatnonzero(count >= max(1, need - aside))
            count = count[found]
        else:
            found, count = np.unique(merged, return_counts=True)
            enough = count >= max(1, need - aside)
            found, count = found[enough], count[enough]
        running = (root[found] != root[q]) & (100 * sizes[found] >= percent * size) & (percent * sizes[found] <= 100 * size)
        found, count = found[running], count[running]
        for left, i in zip(range(len(long), 0, -1), long):
            if not len(found):
                break
            holders = owner[starts[i]:ends[i]]
            at = np.minimum(np.searchsorted(holders, found), len(holders) - 1)
            count = count + (holders[at] == found)
            if left % 16 == 1:  # those that can't reach T any more drop out
                hopeful = count + left - 1 >= need
                found, count = found[hopeful], count[hopeful]
        for other in found[100 * count >= percent * (size + sizes[found] - count)]:
            if root[other] != root[q]:
                links.append((q, int(other)))
                root[root == root[other]] = root[q]
    return links


def _search(words: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        sets = {}
        for expected, text in zip(rows["set_id"], word_hashes(rows["text"])):
            values = distinct(shingles(text, words))
            if _set_id(values) == expected:  # an id may stand on rows of different texts
                sets[expected] = values
        ids = list(sets)
        links = find_links(list(sets.values()), percent) if sets else []
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"], dtype="int64")
    return search


def jaccard_components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Texts link if their sets of ``words``-word shingles have ``percent`` hundredths of their
    union, 80 or more, in common.
    Words are cut at ASCII white space with A-Z lower-cased.  A text of fewer words
    is one shingle; null and blank texts have none and link with nothing.  Equal sets are
    one node of the graph, known by a 64-bit hash, so copies cost no comparisons.
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Rows with a null id
    belong to the rows with an equal set; a set without any id links with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    folder = scratch_path(docs.sparkSession, "shingle-sets")
    docs.mapInArrow(_sets(words, percent), SET_SCHEMA).write.parquet(folder)
    rows = docs.sparkSession.read.schema(SET_SCHEMA).parquet(folder)

    runs = rows.select(F.explode("runs").alias("run"), "set_id")
    shared = (runs.groupBy("run").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
              .where("first < last").select("run", "first").checkpoint())
    near = (runs.join(shared, "run").where("set_id > first")
            .select(F.col("first").alias("a"), F.col("set_id").alias("b")))
    groups = connected_components(near).select(F.col("node").alias("set_id"), F.col("label").alias("near"))

    # One text of each set; small groups share bins, and a large group is dealt to
    # blocks that are searched two at a time.
    chosen = (rows.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
              .join(groups, "set_id"))
    volume = chosen.groupBy("near").agg(F.sum("n").alias("volume"))
    bins = volume.agg(F.ceil(F.sum("volume") / BIN_SHINGLES)).first()[0] or 1
    blocks = F.ceil(2 * F.col("volume") / BIN_SHINGLES)
    block = F.pmod(F.hash("set_id"), F.col("blocks"))
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("block")))
    dealt = chosen.join(volume, "near").withColumn("blocks", blocks).withColumn("block", block)
    alone = dealt.where("blocks <= 2").select(
        "doc_id", "set_id", F.lit(None).cast("long").alias("near"), F.pmod(F.hash("near"), F.lit(bins)).cast("long").alias("i"),
        F.lit(0).cast("long").alias("j"))
    paired = dealt.where("blocks > 2").withColumn("other", other).select(
        "doc_id", "set_id", "near", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    places = alone.unionByName(paired).checkpoint()
    links = (docs.join(broadcast_if_small(places), "doc_id")
             .groupBy("near", "i", "j").applyInPandas(_search(words, percent), "a long, b long"))
    linked = connected_components(links).select(F.col("node").alias("set_id"), "label")

    names = (rows.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(linked, "set_id", "left")
             .withColumn("label", F.coalesce("label", "set_id")))
    least = names.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    members = names.join(least, "label").select("set_id", "component_id")
    return (rows.select("doc_id", "n_shingles", "set_id").join(members, "set_id")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))
