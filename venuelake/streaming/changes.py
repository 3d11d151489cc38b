"""Streaming change feeds: sign-ups into users, creates and patches into the catalogue.

Both feeds arrive in (received_at, request_id) order.  Each micro-batch is
applied to the table as the earlier batches left it, and what a batch adds or
produces is written under its own batch id, so a replayed batch overwrites its
own output instead of applying twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from venuelake.operators import changes
from venuelake.sources.tables import USERS, VENUES
from venuelake.streaming.io import read_batches, write_batch

OUTCOMES = (T.StructType().add("request_id", "long").add("action", "string").add("venue_id", "long")
            .add("caller_id", "long").add("outcome", "string"))


def _start(df: DataFrame, sink, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
            .trigger(**(trigger or {"availableNow": True})).start())


def users_table(spark: SparkSession, base_users: DataFrame, root: str,
                before_batch: int | None = None) -> DataFrame:
    """The users table: the base snapshot plus the accounts added by the batches so far."""
    added = read_batches(spark, f"{root}/accounts", USERS)
    if before_batch is not None:
        added = added.where(F.col("batch") < before_batch)
    return base_users.select(*changes.USER_COLUMNS).unionByName(
        added.select(*changes.USER_COLUMNS))


def register_users_stream(registrations: DataFrame, base_users: DataFrame, root: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Apply sign-up requests batch by batch; accounts and outcomes land under ``root``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = users_table(spark, base_users, root, before_batch=batch_id)
        outcomes = changes.registration_outcomes(current, batch).cache()
        write_batch(outcomes.select("request_id", "user_id", "email_normalised", "outcome"),
                    f"{root}/outcomes", batch_id)
        write_batch(changes.accounts_from_outcomes(outcomes), f"{root}/accounts", batch_id)
        outcomes.unpersist()

    return _start(registrations, sink, checkpoint, trigger)


def change_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every catalogue request so far."""
    return read_batches(spark, f"{root}/outcomes", OUTCOMES).drop("batch")


def catalogue_table(spark: SparkSession, base_venues: DataFrame, root: str,
                    before_batch: int | None = None) -> DataFrame:
    """The catalogue: the newest snapshot written by a batch, or the base snapshot."""
    snapshots = read_batches(spark, f"{root}/venues", VENUES)
    if before_batch is not None:
        snapshots = snapshots.where(F.col("batch") < before_batch)
    newest = snapshots.agg(F.max("batch")).first()[0]
    if newest is None:
        return base_venues.select(*changes.VENUE_COLUMNS)
    return snapshots.where(F.col("batch") == newest).select(*changes.VENUE_COLUMNS)


def sequential_changes(catalogue: DataFrame, users: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalogue after applying one batch of requests one by one in request order, and the
    ``outcome`` of each request.

    Creates are judged against the catalogue; an update is accepted when its
    venue exists at that moment (stored, or created by an earlier request) and
    the caller owns it.
    """
    outcomes = changes.create_outcomes(catalogue, users, batch)
    created = outcomes.where(F.col("outcome") == "created")
    after_creates = catalogue.select(*changes.VENUE_COLUMNS).unionByName(
        changes.venues_from_creates(outcomes))
    created_at = created.select("venue_id", F.col("received_at").alias("_c_at"),
                                F.col("request_id").alias("_c_id"))
    updates = (changes.update_outcomes(after_creates, batch)
               .join(created_at, "venue_id", "left")
               .withColumn("outcome", F.when(
                   F.col("_c_at").isNotNull() & (F.col("outcome") != "no_caller")
                   & (F.struct("received_at", "request_id") <= F.struct("_c_at", "_c_id")),
                   "unknown_venue").otherwise(F.col("outcome")))
               .drop("_c_at", "_c_id"))
    accepted = updates.where(F.col("outcome").isin(*changes.ACCEPTED_PATCHES))
    return (changes.apply_patches(after_creates, accepted),
            outcomes.select(*OUTCOMES.names).unionByName(updates.select(*OUTCOMES.names)))


def venue_changes_stream(venue_changes: DataFrame, base_venues: DataFrame, users: DataFrame,
                         root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Apply create and update requests batch by batch.

    Each batch writes a new snapshot, and what became of each request, under ``root``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = catalogue_table(spark, base_venues, root, before_batch=batch_id)
        venues, outcomes = sequential_changes(current, users, batch)
        write_batch(venues, f"{root}/venues", batch_id, keys=[])
        write_batch(outcomes, f"{root}/outcomes", batch_id)

    return _start(venue_changes, sink, checkpoint, trigger)
