"""Change feeds applied in bulk: sign-ups to ``users``, creates and patches to ``venues``.

Every job returns a new snapshot and never edits its input, so a batch can be
replayed, and the outcome of each request is reported next to the snapshot.
"First" and "latest" always mean by ``(received_at, request_id)``.

Winners among competing requests are picked with an aggregate per key and then
marked by a join on the unique ``request_id``, so a key that carries a large
share of the requests never lands in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelake.functions.text import email_is_valid, normalize_email
from venuelake.functions.time import utc_hour

PATCH_FIELDS = ["name", "city", "category", "capacity", "price_per_hour", "description"]
VENUE_COLUMNS = ["venue_id", "owner_id", "name", "city", "address", "category", "capacity",
                 "price_per_hour", "is_featured", "amenities", "description", "created_at",
                 "updated_at"]
USER_COLUMNS = ["user_id", "email", "full_name", "auth_provider", "role", "city", "created_at"]


def _blank(col: F.Column) -> F.Column:
    """Null, or only white space."""
    return col.isNull() | col.rlike(r"(?U)^\s*\z")


def _first_per_key(candidates: DataFrame, key: str) -> DataFrame:
    """request_id of the first candidate per key, as (request_id, _winner=True)."""
    first = F.min(F.struct("received_at", "request_id"))
    return (candidates.groupBy(key).agg(first.alias("_w"))
            .select(F.col("_w.request_id").alias("request_id"), F.lit(True).alias("_winner")))


def _flag(ids: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct ``key`` values with a constant true ``flag`` column, for left-join marking."""
    return ids.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


# ---------------------------------------------------------------- sign-ups

def registration_outcomes(users: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per sign-up request: its normalised email and what happened to it.

    Outcomes, first that applies: missing_email, invalid_email,
    already_registered, repeated, registered.
    """
    existing = _flag(users.select(normalize_email(F.col("email")).alias("email_normalised")),
                     "email_normalised", "_known")
    reg = (registrations
           .withColumn("email_normalised", normalize_email(F.col("email")))
           .join(existing, "email_normalised", "left"))
    norm = F.col("email_normalised")
    check = (F.when(norm.isNull() | (norm == ""), "missing_email")
             .when(~email_is_valid(norm), "invalid_email")
             .when(F.col("_known").isNotNull(), "already_registered"))
    checked = reg.withColumn("_check", check)
    winners = _first_per_key(checked.where(F.col("_check").isNull()), "email_normalised")
    return (checked.join(winners, "request_id", "left")
            .select("request_id", "user_id", "email_normalised",
                    F.coalesce("_check", F.when(F.col("_winner"), F.lit("registered"))
                               .otherwise(F.lit("repeated"))).alias("outcome"),
                    "received_at", "full_name", "auth_provider"))


def accounts_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """New ``users`` rows for the registered requests."""
    return (outcomes.where(F.col("outcome") == "registered")
            .select("user_id", F.col("email_normalised").alias("email"), "full_name",
                    "auth_provider", F.lit("customer").alias("role"),
                    F.lit(None).cast("string").alias("city"),
                    F.col("received_at").alias("created_at")))


def register_users(users: DataFrame, registrations: DataFrame) -> DataFrame:
    """The users table after sign-up: existing rows unchanged plus one row per new email."""
    new_rows = accounts_from_outcomes(registration_outcomes(users, registrations))
    return users.select(*USER_COLUMNS).unionByName(new_rows)


# ---------------------------------------------------------------- venue creates

def create_outcomes(venues: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """Per create request: no_caller, unknown_caller, missing_name, exists, repeated or created."""
    creates = changes.where(F.col("action") == "create")
    known_callers = _flag(users.select(F.col("user_id").alias("caller_id")), "caller_id", "_caller")
    existing = _flag(venues.select("venue_id"), "venue_id", "_exists")
    marked = (creates.join(known_callers, "caller_id", "left")
              .join(existing, "venue_id", "left"))
    check = (F.when(F.col("caller_id").isNull(), "no_caller")
             .when(F.col("_caller").isNull(), "unknown_caller")
             .when(_blank(F.col("name")), "missing_name")
             .when(F.col("_exists").isNotNull(), "exists"))
    checked = marked.withColumn("_check", check)
    winners = _first_per_key(checked.where(F.col("_check").isNull()), "venue_id")
    return (checked.join(winners, "request_id", "left")
            .withColumn("outcome", F.coalesce(
                "_check", F.when(F.col("_winner"), F.lit("created")).otherwise(F.lit("repeated"))))
            .drop("_caller", "_exists", "_check", "_winner"))


def venues_from_creates(outcomes: DataFrame) -> DataFrame:
    """New catalogue rows for the created venues; the caller becomes the owner."""
    return (outcomes.where(F.col("outcome") == "created")
            .select("venue_id", F.col("caller_id").alias("owner_id"), "name", "city",
                    F.lit(None).cast("string").alias("address"), "category", "capacity",
                    "price_per_hour", F.lit(False).alias("is_featured"),
                    F.array().cast("array<string>").alias("amenities"), "description",
                    F.col("received_at").alias("created_at"),
                    F.col("received_at").alias("updated_at")))


def create_venues(venues: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalogue after create requests: every venue unchanged plus the created ones."""
    created = venues_from_creates(create_outcomes(venues, users, changes))
    return venues.select(*VENUE_COLUMNS).unionByName(created)


# ---------------------------------------------------------------- venue patches

def _patch_values(changes: DataFrame) -> DataFrame:
    """Patch rows with a blank name turned into 'not sent'."""
    return changes.withColumn("name", F.when(~_blank(F.col("name")), F.col("name")))


def update_outcomes(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Per update request: no_caller, unknown_venue, not_owner, empty_patch or applied.

    ``catalogue`` is the catalogue the updates are judged against.
    """
    updates = _patch_values(changes.where(F.col("action") == "update"))
    owners = catalogue.select("venue_id", F.col("owner_id").alias("_owner"),
                              F.lit(True).alias("_found"))
    empty = F.lit(True)
    for field in PATCH_FIELDS:
        empty = empty & F.col(field).isNull()
    check = (F.when(F.col("caller_id").isNull(), "no_caller")
             .when(F.col("_found").isNull(), "unknown_venue")
             .when(~F.coalesce(F.col("caller_id") == F.col("_owner"), F.lit(False)), "not_owner")
             .when(empty, "empty_patch")
             .otherwise("applied"))
    return (updates.join(owners, "venue_id", "left")
            .withColumn("outcome", check).drop("_owner", "_found"))


def apply_patches(catalogue: DataFrame, applied: DataFrame) -> DataFrame:
    """Merge applied patches column by column: latest non-null value wins.

    ``applied`` holds the owners' patch rows only.  Each field takes the value of
    the latest patch in which it is non-null; ``updated_at`` becomes the
    greatest of the stored value and the patches' ``received_at``.
    """
    order = F.struct("received_at", "request_id")
    merged = applied.groupBy("venue_id").agg(
        F.max("received_at").alias("_patched_at"),
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f"_p_{f}")
          for f in PATCH_FIELDS])
    out = catalogue.join(merged, "venue_id", "left")
    return out.select(
        *[F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in PATCH_FIELDS
          else (F.greatest("updated_at", "_patched_at").alias(c) if c == "updated_at"
                else F.col(c))
          for c in VENUE_COLUMNS])


# Owner patches: applied ones carry values, empty ones still count as received.
ACCEPTED_PATCHES = ("applied", "empty_patch")


def update_venues(venues: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalogue after owners' patches; same venue ids, non-owner patches ignored."""
    accepted = update_outcomes(venues, changes).where(F.col("outcome").isin(*ACCEPTED_PATCHES))
    return apply_patches(venues.select(*VENUE_COLUMNS), accepted)


# ---------------------------------------------------------------- whole batch

def venue_change_outcomes(venues: DataFrame, users: DataFrame,
                          changes: DataFrame) -> DataFrame:
    """Every create and update request with the outcome of the catalogue sync."""
    created = create_outcomes(venues, users, changes)
    catalogue = venues.select("venue_id", "owner_id").unionByName(
        created.where(F.col("outcome") == "created")
        .select("venue_id", F.col("caller_id").alias("owner_id")))
    updated = update_outcomes(catalogue, changes)
    cols = ["request_id", "action", "venue_id", "caller_id", "outcome"]
    return created.select(*cols).unionByName(updated.select(*cols))


def apply_venue_changes(venues: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """Creates, then updates against the catalogue that includes the new venues."""
    after_creates = create_venues(venues, users, changes)
    accepted = (update_outcomes(after_creates, changes)
                .where(F.col("outcome").isin(*ACCEPTED_PATCHES)))
    return apply_patches(after_creates, accepted)


def caller_change_activity(venues: DataFrame, users: DataFrame,
                           changes: DataFrame) -> DataFrame:
    """Per authenticated caller: requests, creates, updates, accepted, rejected, not_owner."""
    outcomes = venue_change_outcomes(venues, users, changes).join(
        changes.select("request_id", "received_at"), "request_id")
    accepted = F.col("outcome").isin("created", "applied")
    return (outcomes.where(F.col("caller_id").isNotNull())
            .groupBy("caller_id").agg(
                F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("action") == "create").alias("creates"),
                F.count_if(F.col("action") == "update").alias("updates"),
                F.count_if(accepted).alias("accepted"),
                F.count_if(~accepted).alias("rejected"),
                F.count_if(F.col("outcome") == "not_owner").alias("not_owner"),
                F.min("received_at").alias("first_request_at"),
                F.max("received_at").alias("last_request_at")))


# ---------------------------------------------------------------- history

HISTORY_COLUMNS = ["venue_id", "version", "valid_from", "valid_to", "is_current", "owner_id",
                   *PATCH_FIELDS]


def venue_history(venues: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every venue as a slowly changing dimension.

    Version 0 is the stored row (``valid_from`` null) or the created row;
    each applied patch, in request order, makes the next version by carrying
    the latest non-null value of every field forward.

    The carry-forward is a running scan per venue.  So that a venue with a
    very large share of patches is not scanned in one task, its patches are
    cut into UTC hours: each (venue, hour) is scanned on its own, and a small
    per-hour table carries in the last non-null values and the version count
    of the hours before it.
    """
    created = create_outcomes(venues, users, changes)
    base = (venues.select("venue_id", "owner_id", *PATCH_FIELDS,
                          F.lit(None).cast("timestamp").alias("valid_from"))
            .unionByName(created.where(F.col("outcome") == "created")
                         .select("venue_id", F.col("caller_id").alias("owner_id"),
                                 *PATCH_FIELDS, F.col("received_at").alias("valid_from"))))
    catalogue = base.select("venue_id", "owner_id")
    applied = (update_outcomes(catalogue, changes).where(F.col("outcome") == "applied")
               .select("venue_id", "request_id", "received_at", *PATCH_FIELDS))
    carried = ["owner_id", *PATCH_FIELDS]
    steps = (base.select("venue_id", "owner_id", *PATCH_FIELDS, "valid_from",
                         F.lit(0).alias("_stage"), F.lit(None).cast("bigint").alias("request_id"))
             .unionByName(applied.select("venue_id", F.lit(None).cast("bigint").alias("owner_id"),
                                         *PATCH_FIELDS, F.col("received_at").alias("valid_from"),
                                         F.lit(1).alias("_stage"), "request_id"))
             .withColumn("_hour", F.coalesce(utc_hour("valid_from"),
                                             F.lit("0001-01-01").cast("timestamp"))))
    chunk = ["venue_id", "_stage", "_hour"]
    in_chunk = Window.partitionBy(*chunk).orderBy("valid_from", "request_id")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = steps.select(
        *chunk, "valid_from",
        F.row_number().over(in_chunk).alias("_pos"),
        F.lead("valid_from").over(in_chunk).alias("_next"),
        *[F.last(f, ignorenulls=True).over(running).alias(f"_run_{f}") for f in carried])
    order = F.struct("valid_from", "request_id")
    per_chunk = steps.groupBy(*chunk).agg(
        F.count(F.lit(1)).alias("_n"), F.min("valid_from").alias("_first"),
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f"_last_{f}")
          for f in carried])
    by_venue = Window.partitionBy("venue_id").orderBy("_stage", "_hour")
    before = by_venue.rowsBetween(Window.unboundedPreceding, -1)
    chunks = per_chunk.select(
        *chunk,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy("venue_id")).alias("_total"),
        F.lead("_first").over(by_venue).alias("_next_first"),
        *[F.last(f"_last_{f}", ignorenulls=True).over(before).alias(f"_carry_{f}")
          for f in carried])
    versions = scanned.join(chunks, chunk).select(
        "venue_id",
        (F.col("_offset") + F.col("_pos") - 1).cast("int").alias("version"),
        "valid_from",
        F.coalesce("_next", "_next_first").alias("valid_to"),
        (F.col("_offset") + F.col("_pos") == F.col("_total")).alias("is_current"),
        *[F.coalesce(f"_run_{f}", f"_carry_{f}").alias(f) for f in carried])
    return versions.select(*HISTORY_COLUMNS)


def venue_snapshot_as_of(history: DataFrame, as_of) -> DataFrame:
    """The catalogue as it stood at ``as_of``: each venue's latest version begun by then."""
    started = history.where(F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(as_of)))
    latest = F.max_by(F.struct("version", "owner_id", *PATCH_FIELDS), F.col("version"))
    return (started.groupBy("venue_id").agg(latest.alias("_v"))
            .select("venue_id", "_v.version", "_v.owner_id", *[f"_v.{f}" for f in PATCH_FIELDS]))
