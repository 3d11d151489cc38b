"""Shared inputs of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelake.operators.ingest import record_page_views
from venuelake.sources.tables import Tables


def tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def page_views(spark: SparkSession, base: str, materialize: bool = False) -> DataFrame:
    """The ``page_views`` table derived from the raw posts under ``base``.

    Jobs that read page views along several branches ask for it
    ``materialize``-d: the derivation (parse and de-duplication of the largest
    table) then runs once and is checkpointed to the shared folder, instead of
    once per branch.
    """
    views = record_page_views(Tables(spark, base).page_view_requests)
    return views.checkpoint(eager=True) if materialize else views
