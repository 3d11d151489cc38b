"""Small in-memory tables with the real schemas; missing columns are null."""

from __future__ import annotations

import datetime as dt

from venuelake.sources.tables import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def make(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def page_views(spark, rows: list[dict]):
    from venuelake.sources.tables import PAGE_VIEWS
    data = [tuple(row.get(f.name) for f in PAGE_VIEWS.fields) for row in rows]
    return spark.createDataFrame(data, PAGE_VIEWS)
