"""Streaming sources and the changelog sink shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelake.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``base`` in file order, fixed schema.

    The table is ``<name>.parquet``, one file or a folder of part files; files
    dropped into the folder later are read as they come, oldest first.  With
    ``pattern``, the files directly in ``base`` whose names match it are read
    instead.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(base)
    # A stream takes a plain path for a folder; a glob may match a single file as well.
    return reader.parquet(f"{table_path(base, name)[:-1]}[t]")


# Buckets of a keyed changelog: a micro-batch rereads only the buckets it touched.
BUCKETS = 64


def bucket_of(key: F.Column) -> F.Column:
    """Changelog bucket of a key."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


# Runs that are merged into one of the next level.
RUNS = 10


def _folder(root: str, level: int, last: int) -> str:
    """Folder of the run of ``RUNS ** level`` batches that ends with batch ``last``."""
    return f"{root}/level={level}/run={last}"


def _is_complete(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def current_runs(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The fewest complete folders that hold every batch once; their number grows with the
    logarithm of the batches.  With ``before``, the newest batch, only those of its predecessors."""
    level, start, folders = 0, 0, []
    while _is_complete(spark, _folder(root, level + 1, RUNS ** (level + 1) - 1)):
        level += 1
    while level >= 0:
        folder = _folder(root, level, start + RUNS ** level - 1)
        if _is_complete(spark, folder):
            folders.append(folder)
            start += RUNS ** level
        else:
            level -= 1
    return [f for f in folders if f != _folder(root, 0, before)]


def _write(rows: DataFrame, folder: str, partition: str | None) -> None:
    writer = rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    (writer.partitionBy(partition) if partition else writer).parquet(folder)


def _merge_runs(spark: SparkSession, root: str, schema: T.StructType, batches: int,
                keys: Sequence[str] | None, partition: str | None) -> None:
    """Merge the runs that the first ``batches`` batches have filled up.

    Readers use a merged run once it is complete, and the runs it was made of until then.  Those
    stay, for readers that have begun with them; a storage rule may delete them by age.
    """
    level = 1
    while batches and batches % RUNS ** level == 0:
        target, step = _folder(root, level, batches - 1), RUNS ** (level - 1)
        if not _is_complete(spark, target):
            parts = [_folder(root, level - 1, batches - 1 - i * step) for i in range(RUNS)]
            rows = _read(spark, root, parts, schema)
            if keys is not None:
                last = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
                rows = rows.join(last, [*keys, "batch"], "left_semi").select(*schema.names)
            _write(rows.hint("rebalance", *([partition] if partition else [])), target, partition)
        level += 1


def write_batch(df: DataFrame, root: str, batch_id: int, bucketed: bool = False,
                partition: str | None = None, keys: Sequence[str] | None = None) -> None:
    """Write one micro-batch's rows under ``root``, replacing those of a replayed batch.

    With ``bucketed`` the rows carry a ``bucket`` column and are written one
    folder per bucket, so readers can prune to the buckets they need;
    ``partition`` names another column to do so by.

    Every ``RUNS`` batches are merged into one run, every ``RUNS`` such runs into a longer one, and so
    on.  A merge keeps all rows or, with ``keys``, those of the latest batch for each key (an empty
    list: those of the latest batch).  It waits for the batch after the last one merged, so a
    replayed batch still finds the table as its predecessors left it.
    """
    partition = "bucket" if bucketed else partition
    rows = df.withColumn("batch", F.lit(batch_id).cast("long"))
    _merge_runs(df.sparkSession, root, rows.schema, batch_id, keys, partition)
    _write(rows, _folder(root, 0, batch_id), partition)


def written_rows(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """What micro-batch ``batch_id`` wrote to a bucketed changelog, with its ``bucket``.

    Every action on a micro-batch computes it again, with its state.  A sink that needs its rows
    more than once writes them first and goes on from here.
    """
    full = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    return _read(spark, root, [_folder(root, 0, batch_id)], full)


def touched_buckets(batch: DataFrame) -> list[int]:
    """The distinct buckets of a micro-batch (at most ``BUCKETS`` small numbers)."""
    return [r[0] for r in batch.select("bucket").distinct().collect()]


def _read(spark: SparkSession, root: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:  # limit(0) lets joins with the empty table be left out of a plan
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*schema.names)


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 bucketed: bool = False, partition: str | None = None,
                 before: int | None = None) -> DataFrame:
    """The rows written by :func:`write_batch` under ``root``, with their ``batch``.

    ``partition`` declares the column that the batches are partitioned by, as ``name type``.
    With ``before``, the newest batch, the rows of its predecessors only.
    """
    extra = [T.StructField("batch", T.LongType())]
    if bucketed:
        extra.append(T.StructField("bucket", T.IntegerType()))
    full = T.StructType(list(schema.fields) + extra)
    if partition:
        full = T.StructType(full.fields + T._parse_datatype_string(partition).fields)
    return _read(spark, root, current_runs(spark, root, before), full)


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch per key (a changelog reduced to its current state)."""
    cols = [c for c in rows.columns if c not in keys and c != "batch"]
    last = F.max_by(F.struct(*cols), F.col("batch"))
    return rows.groupBy(*keys).agg(last.alias("_r")).select(*keys, "_r.*")
