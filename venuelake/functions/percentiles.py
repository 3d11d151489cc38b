"""Exact nearest-rank percentiles from pre-aggregated value counts.

For percentile p the nearest-rank value is the smallest value d such that at
least p percent of the group's values are at most d.  Values are first counted
per (group, value), so each group's window covers its distinct values only,
which stays small even when one group holds a large share of all rows.
Integer arithmetic (``cum * 100 >= p * n``) avoids floating-point rank errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_summary(df: DataFrame, keys: Sequence[str], value: str,
                         percents: dict[str, int], extra: bool = True) -> DataFrame:
    """Per group: n, the requested percentiles and, with ``extra``, min, max and mean.

    ``percents`` maps output column names to whole percents, e.g. {"p50": 50}.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")))
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts
              .withColumn("_cum", F.sum("_cnt").over(running))
              .withColumn("_n", F.sum("_cnt").over(group)))
    aggs = [F.first("_n").alias("n")]
    for name, pct in percents.items():
        reached = F.col("_cum") * 100 >= F.col("_n") * pct
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    if extra:
        aggs += [F.min(value).alias("min"), F.max(value).alias("max"),
                 (F.sum(F.col(value) * F.col("_cnt")) / F.first("_n")).alias("mean")]
    return ranked.groupBy(*keys).agg(*aggs)
