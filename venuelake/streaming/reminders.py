"""Reminders about bookings that owners leave unanswered, while the status log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from venuelake.functions.time import utc_day
from venuelake.streaming.io import read_batches, write_batch

WAITS = (T.StructType().add("booking_id", "long").add("pending_since", "timestamp").add("answered_at", "timestamp")
         .add("due_at", "timestamp"))
CLOCK = T.StructType().add("latest", "timestamp")
REMINDERS = (T.StructType().add("booking_id", "long").add("venue_id", "long").add("owner_id", "long")
             .add("pending_since", "timestamp").add("answered_at", "timestamp").add("is_due", "boolean")
             .add("state_batch", "long"))


def booking_waits(changes: DataFrame) -> DataFrame:
    """Per booking, since when it is pending and when it was first answered after that.

    Of the other changes all distinct times are kept, as a late row may move the start of the wait.
    """
    pending = F.col("status") == "pending"
    return (changes.groupBy("booking_id").agg(
        F.min(F.when(pending, F.col("changed_at"))).alias("pending_since"),
        F.collect_set(F.when(~pending, F.col("changed_at"))).alias("others"), F.max("changed_at").alias("latest"))
        .withColumn("answered_at", F.array_min(F.filter("others", lambda t: t >= F.col("pending_since"))))
        .drop("others"))


def unanswered_bookings_stream(changes: DataFrame, bookings: DataFrame, venues: DataFrame, root: str, checkpoint: str,
                               hours: int = 48, trigger: dict | None = None) -> StreamingQuery:
    """Write a reminder once a booking has been pending for more than ``hours``.

    The log's latest time is the clock.  Each micro-batch judges the bookings it changed, and those
    that fell due since the last batch, which it finds by their day under ``root/waits``.  A row of
    ``root/reminders`` holds for the state of a booking after one batch; a later state, such as one
    with an answer that arrived late, takes its place.
    """
    wait = F.expr(f"INTERVAL {hours} HOURS")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("due_at", F.col("pending_since") + wait).persist()
        known = read_batches(spark, f"{root}/clock", CLOCK).where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]
        latest = changed.agg(F.max("latest")).first()[0]
        now = max(t for t in (known, latest) if t is not None) if known or latest else None
        write_batch(spark.createDataFrame([(now,)], CLOCK), f"{root}/clock", batch_id, keys=[])
        waits = changed.where("pending_since is not null").select(*WAITS.names)
        # Each task gets a range of days, or part of a busy one; else it would write a file for every day.
        by_day = waits.withColumn("due_day", utc_day("due_at")).repartitionByRange("due_day", "booking_id")
        write_batch(by_day, f"{root}/waits", batch_id, partition="due_day")

        judged = waits.withColumn("state_batch", F.lit(batch_id).cast("long"))
        if known is not None:
            day = F.col("due_day")
            judged = judged.unionByName(
                read_batches(spark, f"{root}/waits", WAITS, partition="due_day date")
                .where((F.col("batch") < batch_id) & (day >= utc_day(F.lit(known))) & (day <= utc_day(F.lit(now)))
                       & (F.col("due_at") >= F.lit(known)) & (F.col("due_at") < F.lit(now)))
                .select(*WAITS.names, F.col("batch").alias("state_batch")))
        late = F.col("answered_at").isNull() | (F.col("answered_at") > F.col("due_at"))
        reminders = (judged.withColumn("is_due", late & (F.col("due_at") < F.lit(now)))
                     .join(bookings.select("booking_id", "venue_id"), "booking_id")
                     .join(venues.select("venue_id", "owner_id"), "venue_id", "left").select(*REMINDERS.names))
        write_batch(reminders, f"{root}/reminders", batch_id)
        changed.unpersist()

    return (booking_waits(changes).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(**(trigger or {"availableNow": True})).start())


def reminders_table(spark: SparkSession, root: str) -> DataFrame:
    """Reminders that hold: of each booking the one for its latest state, if it is due."""
    rows = read_batches(spark, f"{root}/reminders", REMINDERS)
    columns = ["venue_id", "owner_id", "pending_since", "answered_at"]
    last = F.max_by(F.struct("is_due", *columns), F.struct("state_batch", "is_due"))
    return (rows.groupBy("booking_id").agg(last.alias("r")).where("r.is_due")
            .select("booking_id", *[f"r.{c}" for c in columns]))
