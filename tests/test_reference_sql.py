"""Each job with reference SQL equals that SQL on DuckDB, on clean and on odd tables."""

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_root
from venuelake.operators.reference import available, reference_sql
from venuelake.plans import catalogue, changes, publish, reports, streams, traffic

JOBS = {
    **{name: getattr(reports, name) for name in dir(reports) if not name.startswith("_")},
    **{name: getattr(catalogue, name) for name in dir(catalogue) if not name.startswith("_")},
    **{name: getattr(traffic, name) for name in dir(traffic) if not name.startswith("_")},
    **{name: getattr(changes, name) for name in dir(changes) if not name.startswith("_")},
    **{name: getattr(publish, name) for name in dir(publish) if not name.startswith("_")},
    **{name: getattr(streams, name) for name in dir(streams) if name.endswith("_stream")},
}


@pytest.mark.parametrize("folder", os.environ.get("REFERENCE_FOLDERS", "sf0.001,odd").split(","))
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    expected = duckdb_rows(base, reference_sql(name))
    actual = spark_rows(JOBS[name](spark, base))
    assert_same_rows(actual, expected)
