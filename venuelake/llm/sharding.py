"""Shards by jump consistent hashing, which keeps no table of the ring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.llm.numbering import number_within


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, that ``key`` belongs to.

    A key jumps from shard b to the next shard count at which it moves, drawn from a
    hash of the key and b, and stays at its last stop below ``shards``.  With one more
    shard it either stays or goes to the new one.  Null is a key like any other.
    """
    def jump(state: Column, _: Column) -> Column:
        here = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, here), 11) + 1) / F.lit(float(2 ** 53))
        return F.when(here < shards, F.struct(
            here.alias("shard"), F.floor((here + 1) / draw).alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)["shard"].cast("int")


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = 24,
                  block_rows: int = 100_000) -> DataFrame:
    """``rows`` with ``shard``, gapless ``slot`` in it, and ``grown_shard`` for one more shard.

    Columns of these names are replaced.  Rows with equal keys, null ones too, share a
    shard.  An empty table stays empty.
    """
    placed = rows.drop("slot").withColumns({
        "shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)})
    return number_within(placed, "shard", F.col(key), "slot", block_rows)


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", shards: int = 24) -> None:
    """Write ``docs`` as Parquet, one folder per shard."""
    (docs.withColumn("shard", jump_shard(F.col(key), shards))
     .repartition("shard", F.pmod(F.xxhash64(F.col(key)), F.lit(16)))
     .write.partitionBy("shard").parquet(path))
