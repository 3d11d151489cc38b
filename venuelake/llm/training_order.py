"""Token ids as fixed-length sequences in a keyed global training order.

A Feistel permutation of 0 to N - 1 gives every sequence its place in training, so no
table of the shuffled order exists, and shards hold consecutive places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelake.llm import byte_tokens
from venuelake.session import scratch_path

ROUNDS = 6
PER_SHARD = 4096


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit hash of each number under ``key``."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(index: np.ndarray, total: int, seed: int) -> np.ndarray:
    """The place of each index in a keyed permutation of 0 to ``total`` - 1.

    A balanced Feistel network permutes the next even power of two; what falls beyond
    ``total`` walks on along its cycle until it is back inside.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    place, walking = index.astype("u8"), np.arange(len(index))
    while len(walking):
        left, right = place[walking] >> half, place[walking] & low
        for turn in range(ROUNDS):
            left, right = right, left ^ (_mixed(right, seed * ROUNDS + turn) & low)
        place[walking] = left << half | right
        walking = walking[place[walking] >= total]
    return place.astype("i8")


def _sequences(batches: Iterator[pa.RecordBatch], ranks_path: str, length: int) -> Iterator[pa.RecordBatch]:
    """Documents of a partition end to end, cut every ``length`` ids; the last one is filled up."""
    tokenizer = byte_tokens.load(ranks_path)
    end = tokenizer.n_vocab
    kind = "<u2" if end < 2 ** 16 else "<u4"
    ids, owners = [], []

    def cut(last: bool) -> pa.RecordBatch:
        nonlocal ids, owners
        flat = np.concatenate(ids) if ids else np.empty(0, kind)
        docs = np.array([d for d, _ in owners], object)
        ends = np.cumsum([n for _, n in owners])
        if last:
            flat = np.append(flat, np.full(-len(flat) % length, end, kind))
        full = len(flat) // length
        first = np.searchsorted(ends, np.arange(full) * length, "right")
        final = np.minimum(np.searchsorted(ends, np.arange(1, full + 1) * length), len(docs) - 1)
        out = {"tokens": [flat[i * length:(i + 1) * length].tobytes() for i in range(full)],
               "doc_ids": [docs[a:b + 1].tolist() for a, b in zip(first, final)]}
        ids, rest = [flat[full * length:]], np.searchsorted(ends, full * length, "right")
        owners = [(d, int(e - max(s, full * length))) for d, s, e in
                  zip(docs[rest:], np.append(0, ends)[rest:], ends[rest:])]
        return pa.RecordBatch.from_pydict(
            out, pa.schema([("tokens", pa.binary()), ("doc_ids", pa.list_(pa.int64()))]))

    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids.append(np.array([*tokenizer.encode_ordinary(text or ""), end], kind))
            owners.append((doc, len(ids[-1])))
            if len(ids) >= 500:
                yield cut(False)
    if owners:
        yield cut(True)


def training_sequences(spark: SparkSession, docs: DataFrame, ranks_path: str, length: int = 1024,
                       per_shard: int = PER_SHARD, seed: int = 1) -> DataFrame:
    """Every id of ``docs`` (``doc_id``, ``text``) in sequences, dealt to a global order.

    Returns ``slot`` (0 to N - 1, each once), ``shard`` and ``row`` (its place in files of
    ``per_shard`` sequences), ``tokens`` (``length`` little-endian ids, two bytes each if the
    vocabulary allows) and ``doc_ids``, the documents it holds.  A document ends with the id
    after the vocabulary's last; null and empty texts are that id alone.  Sequences are
    written once, so their numbers hold when an executor is lost.
    """
    folder = scratch_path(docs.sparkSession, "sequences")
    (docs.select("doc_id", "text")
     .mapInArrow(lambda batches: _sequences(batches, ranks_path, length), "tokens binary, doc_ids array<long>")
     .withColumn("id", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(folder))
    kept = spark.read.schema("tokens binary, doc_ids array<long>, id long").parquet(folder)
    part = F.shiftright("id", 33)
    # One row for each input partition: where its sequences start in the whole.
    starts = (kept.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
              .select("part", "n", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start")))
    table = {r.part: (r.start, r.n) for r in starts.collect()}
    total = sum(n for _, n in table.values())

    @F.pandas_udf("long")
    def place(ids: pd.Series) -> pd.Series:
        start = (ids.to_numpy() >> 33)
        index = np.fromiter((table[p][0] for p in start.tolist()), "i8", len(start))
        return pd.Series(permute(index + (ids.to_numpy() & (2 ** 33 - 1)), total, seed))

    shards = max(1, -(-total // per_shard))
    return (kept.withColumn("slot", place("id"))
            .select("slot", F.floor(F.col("slot") / per_shard).alias("shard"),
                    (F.col("slot") % per_shard).cast("int").alias("row"), "tokens", "doc_ids")
            .repartitionByRange(min(shards, 100_000), "shard").sortWithinPartitions("shard", "slot"))


def write_shards(sequences: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in the order of their slots."""
    sequences.write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, from_slot: int = 0, per_shard: int = PER_SHARD) -> DataFrame:
    """The written sequences from ``from_slot`` on; shards that end before it aren't opened."""
    shard, row = divmod(from_slot, per_shard)
    later = (F.col("shard") > shard) | ((F.col("shard") == shard) & (F.col("row") >= row))
    return (spark.read.schema("slot long, shard long, row int, tokens binary, doc_ids array<long>").parquet(path)
            .where(later).select("slot", "shard", "row", "tokens", "doc_ids"))
