"""How many tasks share a table, so that the memory of one doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 300_000


def tasks_for(df: DataFrame) -> int:
    """Enough tasks for ``ROWS_PER_TASK`` rows each, and at least one per core.

    The rows are counted, so ``df`` should be a stored table.  Spark merges small shuffle
    partitions by their compressed size, but never those of a ``repartition`` to a number.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
