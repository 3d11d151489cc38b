"""Page-view ingestion: raw posts to the ``page_views`` table, and its quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions import bodies
from venuelake.functions.tasks import tasks_for
from venuelake.functions.time import utc_day

PAGE_VIEW_COLUMNS = ["view_id", "ts", "page", "user_id", "session_id"]
# Tasks that share the copies of one request in a large table.
COPY_TASKS = 16


def parse_page_view_requests(requests: DataFrame) -> DataFrame:
    """Per raw request row: the three fields the posting endpoint reads, with defaults.

    Adds ``body_ok`` (exactly one JSON object), ``page`` ('' by default),
    ``user_id``, ``session_id`` and ``user_id_is_string``.  No row is dropped.
    """
    # A body that repeats a key is valid; sessions refuse it unless told so.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = (requests.withColumn("_f", bodies.body_fields(F.col("body"))))
    with_fields = (fields
                   .withColumn("body_ok", bodies.body_is_object(F.col("body"), F.col("_f")))
                   .withColumn("_f", F.when(F.col("body_ok"), F.col("_f"))))
    kinds = with_fields.withColumns({
        "_pk": bodies.kind_of(F.col("_f.page")),
        "_uk": bodies.kind_of(F.col("_f.user_id")),
        "_sk": bodies.kind_of(F.col("_f.session_id"))})
    return (kinds.withColumns({
        "page": F.coalesce(bodies.page_value(F.col("_f.page"), F.col("body"), F.col("_pk")), F.lit("")),
        "user_id": bodies.user_id_value(F.col("_f.user_id"), F.col("_uk")),
        "session_id": bodies.session_id_value(F.col("_f.session_id"), F.col("_sk")),
        "user_id_is_string": bodies.user_id_sent_as_string(F.col("_f.user_id"), F.col("_uk"))})
        .drop("_f", "_pk", "_uk", "_sk"))


def spread_for_parsing(requests: DataFrame) -> DataFrame:
    """Raw posts spread over at least the cluster's default parallelism.

    Parsing is CPU-bound; a few large unsplittable files would otherwise be
    parsed by a few tasks.  Inputs that already have enough splits are left
    as they are, so large tables pay no extra shuffle.
    """
    wanted = requests.sparkSession.sparkContext.defaultParallelism
    if requests.rdd.getNumPartitions() >= wanted:
        return requests
    return requests.repartition(wanted)


def record_page_views(requests: DataFrame) -> DataFrame:
    """One ``page_views`` row per distinct request id.

    ``view_id`` is the request id and ``ts`` its earliest ``received_at``;
    copies and redeliveries collapse into one row.  Bodies are parsed where
    the posts are read and copies are collapsed map-side before the shuffle
    by request id, so even a request logged a huge number of times sends at
    most one row per input partition to the task that owns its id.  Large tables
    are dealt to more tasks, by id and place in the input and then by id.
    """
    def earliest(posts: DataFrame, *key: str) -> DataFrame:
        first = F.min_by(F.struct("page", "user_id", "session_id"), F.col("received_at"))
        return (posts.groupBy(*key).agg(F.min("received_at").alias("received_at"), first.alias("_v"))
                .select(*key, "received_at", "_v.*"))

    raw = requests.select("request_id", "received_at", "body")
    tasks = tasks_for(raw)
    if tasks > raw.sparkSession.sparkContext.defaultParallelism:
        dealt = (raw.withColumn("_place", F.spark_partition_id() % COPY_TASKS)
                 .repartition(tasks, "request_id", "_place"))
        parsed = (earliest(parse_page_view_requests(dealt), "request_id", "_place")
                  .repartition(tasks, "request_id"))
    else:
        parsed = parse_page_view_requests(spread_for_parsing(raw))
    return earliest(parsed, "request_id").select(
        F.col("request_id").alias("view_id"), F.col("received_at").alias("ts"), "page", "user_id", "session_id")


def page_view_body_quality(requests: DataFrame) -> DataFrame:
    """Daily quality report of raw posts: copies, unreadable bodies, missing fields.

    A request counts on the UTC day of its earliest ``received_at``; ``rows``
    counts every table row on the day of its own ``received_at``.
    """
    raw = spread_for_parsing(requests.select("request_id", "received_at", "body"))
    parsed = parse_page_view_requests(raw)
    rows_per_day = (parsed.groupBy(utc_day("received_at").alias("day"))
                    .agg(F.count(F.lit(1)).alias("rows")))
    first = F.min_by(F.struct("body_ok", "page", "user_id", "session_id",
                              "user_id_is_string"), F.col("received_at"))
    per_request = (parsed.groupBy("request_id")
                   .agg(F.min("received_at").alias("ts"), first.alias("_r"))
                   .select(utc_day("ts").alias("day"), "_r.*"))
    requests_per_day = per_request.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("body_ok")).alias("bad_body"),
        F.count_if(F.col("page") == "").alias("no_page"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous"),
        F.count_if(F.col("user_id_is_string")).alias("string_user_id"),
        F.count_if(F.col("session_id").isNull()).alias("no_session"))
    zero = F.lit(0).cast("bigint")
    return (rows_per_day.join(requests_per_day, "day", "full")
            .select("day",
                    F.coalesce("rows", zero).alias("rows"),
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("requests", "bad_body", "no_page", "anonymous",
                       "string_user_id", "no_session")]))


def page_views_in_days(page_views: DataFrame, start_day, end_day) -> DataFrame:
    """``page_views`` rows whose UTC day lies in [start_day, end_day], with ``day`` added."""
    day = utc_day("ts")
    return (page_views.withColumn("day", day)
            .where((F.col("day") >= F.lit(start_day)) & (F.col("day") <= F.lit(end_day)))
            .select("view_id", "ts", "day", "page", "user_id", "session_id"))
