"""Batches of a streaming table are merged as they add up, and readers see the same rows throughout."""

import pytest
from pyspark.sql import functions as F

from venuelake.sources.tables import PAGE_VIEWS
from venuelake.streaming import io
from venuelake.streaming.ingest import page_views_table

NUMBERS = "k long, v long"


@pytest.fixture(autouse=True)
def short_runs(monkeypatch):
    monkeypatch.setattr(io, "RUNS", 3)


def rows(spark, root, **kwargs):
    schema = spark.createDataFrame([], NUMBERS).schema
    return sorted(map(tuple, io.read_batches(spark, root, schema, **kwargs).collect()))


def test_all_rows_stay_and_folders_read_grow_slowly(spark, tmp_path):
    root = str(tmp_path / "log")
    assert rows(spark, root) == []
    for b in range(11):
        io.write_batch(spark.createDataFrame([(1, b), (b, 0)][:b % 3], NUMBERS), root, b)  # some batches are empty
        assert rows(spark, root) == sorted((*r, i) for i in range(b + 1) for r in [(1, i), (i, 0)][:i % 3])
    names = [f.removeprefix(root) for f in io.current_runs(spark, root)]
    assert names == ["/level=2/run=8", "/level=0/run=9", "/level=0/run=10"]


def test_latest_rows_of_each_key(spark, tmp_path):
    root, snapshots = str(tmp_path / "keyed"), str(tmp_path / "snapshots")
    for b in range(4):
        df = spark.createDataFrame([(b % 2, b), (b % 2, b + 10), (7, b)], NUMBERS).withColumn("bucket", F.lit(b % 2))
        io.write_batch(df, root, b, bucketed=True, keys=["k"])
        io.write_batch(df.drop("bucket"), snapshots, b, keys=[])
    # The first three batches are one run: key 0 has its rows of batch 2, key 1 those of batch 1.
    assert rows(spark, root, bucketed=True) == [
        (0, 2, 2, 0), (0, 12, 2, 0), (1, 1, 1, 1), (1, 3, 3, 1), (1, 11, 1, 1), (1, 13, 3, 1), (7, 2, 2, 0), (7, 3, 3, 1)]
    assert rows(spark, snapshots) == [(0, 2, 2), (0, 12, 2), (1, 3, 3), (1, 13, 3), (7, 2, 2), (7, 3, 3)]


def test_readers_keep_their_rows_during_a_merge(spark, tmp_path):
    """A reader from before the merge, one that meets a half-written run, and a replayed batch."""
    root = str(tmp_path / "views")

    def write(batch, ids):
        df = spark.createDataFrame([(i, None, f"/{batch}", None, None) for i in ids], PAGE_VIEWS)
        io.write_batch(df, root, batch, keys=["view_id"])

    for b in range(3):
        write(b, [b, 9])
    before = page_views_table(spark, root)
    expected = [(0, "/0"), (1, "/1"), (2, "/2"), (9, "/2")]
    (tmp_path / "views" / "level=1" / "run=2").mkdir(parents=True)  # begun, not complete
    assert sorted((r.view_id, r.page) for r in page_views_table(spark, root).collect()) == expected
    write(3, [3])
    write(3, [3])
    assert io.current_runs(spark, root)[0].endswith("level=1/run=2")
    assert sorted((r.view_id, r.page) for r in before.collect()) == expected
    after = page_views_table(spark, root).collect()
    assert sorted((r.view_id, r.page) for r in after) == sorted([*expected, (3, "/3")])
