"""Data-quality reports: duplicate accounts, dangling references, column profiles, copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.text import normalize_email


def duplicate_accounts_by_email(users: DataFrame) -> DataFrame:
    """Emails (trimmed, lower-cased) held by two or more accounts, and the one to keep."""
    keyed = (users.select("user_id", "created_at",
                          normalize_email(F.col("email")).alias("email_key"))
             .where(F.col("email_key").isNotNull() & (F.col("email_key") != "")))
    return (keyed.groupBy("email_key").agg(
                F.count(F.lit(1)).alias("accounts"),
                F.sort_array(F.collect_list("user_id")).alias("user_ids"),
                F.min_by("user_id", F.struct("created_at", "user_id")).alias("keep_user_id"))
            .where(F.col("accounts") >= 2))


def _reference_check(name: str, rows: DataFrame, column: str, target: DataFrame,
                     target_column: str) -> DataFrame:
    """rows_checked, orphans and distinct orphans of one reference, as one row.

    References are first reduced to distinct values with their counts, so the
    join against the target moves one row per distinct value.
    """
    values = (rows.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    present = target.select(F.col(target_column).alias("_v")).distinct()
    marked = values.join(present.withColumn("_hit", F.lit(True)), "_v", "left")
    orphan = F.col("_hit").isNull()
    return marked.agg(
        F.lit(name).alias("check"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
        F.count_if(orphan).alias("distinct_orphans"))


def orphan_references_report(users: DataFrame, venues: DataFrame, bookings: DataFrame,
                             reviews: DataFrame, venue_changes: DataFrame,
                             page_views: DataFrame) -> DataFrame:
    """Eight reference checks between tables, one row each."""
    updates = venue_changes.where(F.col("action") == "update")
    checks = [
        _reference_check("venues.owner_id", venues, "owner_id", users, "user_id"),
        _reference_check("bookings.venue_id", bookings, "venue_id", venues, "venue_id"),
        _reference_check("bookings.user_id", bookings, "user_id", users, "user_id"),
        _reference_check("reviews.venue_id", reviews, "venue_id", venues, "venue_id"),
        _reference_check("reviews.user_id", reviews, "user_id", users, "user_id"),
        _reference_check("reviews.booking_id", reviews, "booking_id", bookings, "booking_id"),
        _reference_check("venue_changes.venue_id", updates, "venue_id", venues, "venue_id"),
        _reference_check("page_views.user_id", page_views, "user_id", users, "user_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


def table_profile(name: str, table: DataFrame) -> DataFrame:
    """Per column of ``table``: rows, nulls and distinct non-null values (one pass)."""
    fields = table.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        col = F.col(f"`{f.name}`")
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        aggs.append(F.count_distinct(col).alias(f"d{i}"))
    profiled = table.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"d{i}").alias("distinct_values"))
        for i, f in enumerate(fields)]))
    return (profiled.select(F.lit(name).alias("table_name"), "rows", stacked.alias("_c"))
            .select("table_name", "_c.column_name", "rows", "_c.nulls", "_c.distinct_values"))


def table_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of every column of every given table."""
    return reduce(DataFrame.unionByName,
                  [table_profile(name, df) for name, df in tables.items()])


def repeated_requests_report(page_view_requests: DataFrame,
                             api_requests: DataFrame) -> DataFrame:
    """Rows, distinct ids, extra rows, exact copies and redelivered ids of both request logs."""
    def report(name: str, table: DataFrame, time_column: str) -> DataFrame:
        cols = table.columns
        whole_rows = (table.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
                      .groupBy("request_id").agg(
                          F.sum("_copies").alias("_rows"),
                          F.count(F.lit(1)).alias("_distinct_rows"),
                          F.count_distinct(time_column).alias("_times")))
        return whole_rows.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_ids"),
            (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).cast("bigint")
            .alias("extra_rows"),
            F.coalesce(F.sum(F.col("_rows") - F.col("_distinct_rows")), F.lit(0))
            .cast("bigint").alias("exact_copies"),
            F.count_if(F.col("_times") >= 2).alias("redelivered_ids"))
    return report("page_view_requests", page_view_requests, "received_at").unionByName(
        report("api_requests", api_requests, "ts"))
