"""Gapless numbers for rows without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, key: Column, name: str, block_rows: int) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    Rows are dealt by a hash of ``key`` into blocks of about ``block_rows`` rows; a
    block starts where the earlier blocks of its group end, so each task sorts one
    block.  Rows that agree in every column may take each other's numbers.
    """
    blocks = df.agg(F.ceil(F.count(F.lit(1)) / block_rows)).first()[0] or 1
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_rows"))
              .select(group, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_block").orderBy(key, *[c for c in df.columns if c != group])
    return (dealt.join(starts, [group, "_block"])
            .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1)
            .drop("_block", "_start"))
