"""Exact token length histogram of a corpus, answering every context limit."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.llm import byte_tokens

BLOCK = 1024  # lengths whose running sums one task adds up


def token_count(text: Column, ranks_path: str) -> Column:
    """Number of byte-level BPE ids of the whole text; null and empty texts have 0."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = byte_tokens.load(ranks_path).encode_ordinary
        return pd.Series([len(encode(t or "")) for t in texts], dtype="int64")

    return count(text)


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, with sums over all documents up to and beyond it.

    ``documents`` have this length, ``longer`` exceed it, ``share`` is the part of all
    documents that are at most this long, ``tokens`` sums those documents' lengths and
    ``truncated_tokens`` is the corpus total when every document is cut to this length.
    Null lengths are left out; an empty table gives no rows.  Documents are counted per
    length before anything is summed, and sums run over blocks of lengths, then inside them.
    """
    counts = (lengths.where(F.col(length).isNotNull())
              .groupBy(F.col(length).cast("long").alias("n_tokens"))
              .agg(F.count(F.lit(1)).alias("documents"))
              .withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
              .checkpoint())  # used twice below; the texts are tokenised once
    tokens = F.col("n_tokens") * F.col("documents")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    beyond = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(tokens).alias("t"))
              .select("block", F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_before"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                      F.coalesce(F.sum("n").over(beyond), F.lit(0)).alias("beyond")))
    up = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    down = (Window.partitionBy("block").orderBy(F.desc("n_tokens"))
            .rowsBetween(Window.unboundedPreceding, -1))
    return (counts.join(blocks, "block")
            .withColumns({"longer": F.col("beyond") + F.coalesce(F.sum("documents").over(down), F.lit(0)),
                          "up_to": F.col("before") + F.sum("documents").over(up),
                          "tokens": F.col("tokens_before") + F.sum(tokens).over(up)})
            .select("n_tokens", "documents", "longer",
                    (F.col("up_to") / (F.col("up_to") + F.col("longer"))).alias("share"), "tokens",
                    (F.col("tokens") + F.col("n_tokens") * F.col("longer")).alias("truncated_tokens")))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: tokens left and documents cut when the context holds ``limit`` tokens."""
    fits = F.col("n_tokens") <= limit
    count = F.coalesce(F.sum(F.when(~fits, F.col("documents"))), F.lit(0))
    kept = F.coalesce(F.sum(F.when(fits, F.col("n_tokens") * F.col("documents"))), F.lit(0))
    return histogram.agg((kept + limit * count).alias("tokens"), count.alias("documents_cut"))
