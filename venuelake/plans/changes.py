"""Change-feed jobs: sign-ups and catalogue sync, with snapshots written to new folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.operators import changes, prices, retention
from venuelake.plans.inputs import page_views, tables
from venuelake.plans.publish import publish
from venuelake.session import scratch_path

# Instant of the catalogue view used by the audit report.
SNAPSHOT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


# Accounts unused since then lose their personal data.
RETENTION_CUTOFF = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a table snapshot to ``path`` (a new folder) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_outcomes(outcomes: DataFrame, requests: DataFrame, accepted: tuple[str, ...],
                   root: str) -> DataFrame:
    """Write every request's outcome, and rejected requests as sent, with their ``reason``, to
    ``quarantine`` beside it; return the outcomes."""
    written = write_snapshot(outcomes, f"{root}/outcomes")
    rejected = (written.where(~F.col("outcome").isin(*accepted))
                .select("request_id", F.col("outcome").alias("reason")).distinct())
    write_snapshot(requests.join(rejected, "request_id"), f"{root}/quarantine")
    return written


def register_users(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """New users snapshot plus the per-request outcomes next to it."""
    t = tables(spark, base)
    root = path or scratch_path(spark, "users_snapshot")
    outcomes = changes.registration_outcomes(t.users, t.registrations)
    written = write_snapshot(outcomes, f"{root}/outcomes")
    users = t.users.select(*changes.USER_COLUMNS).unionByName(
        changes.accounts_from_outcomes(written))
    return write_snapshot(users, f"{root}/users")


def registration_outcomes(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Outcome of every sign-up request; rejected ones are written to a quarantine."""
    t = tables(spark, base)
    outcomes = changes.registration_outcomes(t.users, t.registrations).select(
        "request_id", "user_id", "email_normalised", "outcome")
    return write_outcomes(outcomes, t.registrations, ("registered",),
                          path or scratch_path(spark, "registrations"))


def create_venues(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the catalogue after create requests to a new folder."""
    t = tables(spark, base)
    return write_snapshot(changes.create_venues(t.venues, t.users, t.venue_changes),
                          path or scratch_path(spark, "venues_created"))


def update_venues(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the catalogue after owners' patches to a new folder."""
    t = tables(spark, base)
    return write_snapshot(changes.update_venues(t.venues, t.venue_changes),
                          path or scratch_path(spark, "venues_updated"))


def apply_venue_changes(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Nightly sync: write the audited outcomes and the new venues snapshot to a new folder."""
    t = tables(spark, base)
    root = path or scratch_path(spark, "venues_snapshot")
    write_snapshot(changes.venue_change_outcomes(t.venues, t.users, t.venue_changes),
                   f"{root}/outcomes")
    return write_snapshot(changes.apply_venue_changes(t.venues, t.users, t.venue_changes),
                          f"{root}/venues")


def venue_change_outcomes(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Outcome of every catalogue request; rejected ones are written to a quarantine."""
    t = tables(spark, base)
    return write_outcomes(changes.venue_change_outcomes(t.venues, t.users, t.venue_changes),
                          t.venue_changes, ("created", "applied"),
                          path or scratch_path(spark, "venue_changes"))


def caller_change_activity(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return changes.caller_change_activity(t.venues, t.users, t.venue_changes)


def venue_history(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Publish the venue version history under ``path``, which readers follow to the latest run."""
    t = tables(spark, base)
    root = path or scratch_path(spark, "venue_history")
    history = changes.venue_history(t.venues, t.users, t.venue_changes)
    return publish(spark, root, {"venue_history": history})["venue_history"]


def venue_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Price periods of every venue, from the published version history."""
    return prices.venue_price_history(venue_history(spark, base), tables(spark, base).bookings)


def anonymise_inactive_users(spark: SparkSession, base: str, path: str | None = None,
                             cutoff: dt.datetime = RETENTION_CUTOFF) -> DataFrame:
    """Write ``users`` and ``registrations`` without the data of accounts unused since ``cutoff``.

    Both go to a new folder; the input tables stay as they are.  Returns the users.
    """
    t = tables(spark, base)
    root = path or scratch_path(spark, "anonymised")
    users = write_snapshot(retention.anonymise_inactive_users(
        t.users, t.venues, page_views(spark, base), t.bookings, t.reviews, t.api_requests, cutoff), f"{root}/users")
    write_snapshot(retention.registrations_without_erased(t.registrations, t.users, users), f"{root}/registrations")
    return users


def venue_snapshot_as_of(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    history = changes.venue_history(t.venues, t.users, t.venue_changes)
    return changes.venue_snapshot_as_of(history, SNAPSHOT_AS_OF)
