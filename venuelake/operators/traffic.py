"""API request log: endpoint labels and traffic, error, latency and sign-in reports.

Labels replay the routing rules of the three API services (main, analytics,
social) on the logged method and URI.  Copies of a log line are identical, so
they are removed with a whole-row ``distinct`` (a hash aggregate) before any
report counts requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.functions.ids import NUMERIC_PATTERN
from venuelake.functions.percentiles import nearest_rank_summary
from venuelake.functions.time import utc_day, utc_hour


def _strip_slashes(col: Column) -> Column:
    return F.regexp_replace(col, r"^/+|/+$", "")


def endpoint_label(service: Column, method: Column, uri: Column) -> Column:
    """The endpoint the routers dispatch a request to, or why none.

    Values: 'preflight', 'not_found', 'method_not_allowed' or a route label
    such as 'venues.get' or 'analytics.popular'.  Matching is case-sensitive.
    """
    path = F.substring_index(uri, "?", 1)
    # analytics: every '/api/analytics/' removed, one segment used
    a_seg = F.substring_index(_strip_slashes(F.replace(path, F.lit("/api/analytics/"),
                                                        F.lit(""))), "/", 1)
    analytics = (F.when(method == "GET",
                        F.when(a_seg == "platform", "analytics.platform")
                        .when(a_seg == "popular-venues", "analytics.popular")
                        .otherwise("not_found"))
                 .when(method == "POST",
                       F.when(a_seg == "page-view", "analytics.page_view")
                       .otherwise("not_found"))
                 .otherwise("method_not_allowed"))
    # main: every '/api' removed, the first two segments used
    segs = F.split(_strip_slashes(F.replace(path, F.lit("/api"), F.lit(""))), "/")
    a = F.coalesce(F.get(segs, 0), F.lit(""))
    b = F.coalesce(F.get(segs, 1), F.lit(""))

    def only(wanted: str, label: str) -> Column:
        return F.when(method == wanted, label).otherwise("method_not_allowed")

    auth = (F.when(b.isin("login", "register", "logout"),
                   F.when(method == "POST", F.concat(F.lit("auth."), b))
                   .otherwise("method_not_allowed"))
            .otherwise("not_found"))
    venues = (F.when(b == "", F.when(method == "GET", "venues.list")
                     .when(method == "POST", "venues.create")
                     .otherwise("method_not_allowed"))
              .when(b == "featured", only("GET", "venues.featured"))
              .when(b == "my-venue", only("GET", "venues.mine"))
              .when(b == "dashboard-stats", only("GET", "venues.dashboard"))
              .when(b.rlike(NUMERIC_PATTERN),
                    F.when(method == "GET", "venues.get")
                    .when(method == "PUT", "venues.update")
                    .otherwise("method_not_allowed"))
              .otherwise("not_found"))
    main = F.when(a == "auth", auth).when(a == "venues", venues).otherwise("not_found")
    social = (F.when(method == "GET", "social.start")
              .when(method == "POST", "social.callback")
              .otherwise("method_not_allowed"))
    return (F.when(method == "OPTIONS", "preflight")
            .when(service == "social", social)
            .when(service == "analytics", analytics)
            .when(service == "main", main)
            .otherwise("not_found"))


def distinct_requests(api_requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request id (copies of a log line are identical whole rows)."""
    return api_requests.select("request_id", *columns).distinct()


def label_api_requests(api_requests: DataFrame) -> DataFrame:
    """One labelled row per distinct request id."""
    rows = distinct_requests(api_requests, "ts", "service", "method", "uri")
    return rows.select("request_id", "ts", "service", "method",
                       endpoint_label(F.col("service"), F.col("method"), F.col("uri"))
                       .alias("endpoint"))


def _errors() -> list[Column]:
    status = F.col("status")
    return [F.count_if(status.between(400, 499)).alias("client_errors"),
            F.count_if(status.between(500, 599)).alias("server_errors")]


def endpoint_traffic(api_requests: DataFrame) -> DataFrame:
    """Daily requests, client errors and server errors per service and endpoint."""
    rows = distinct_requests(api_requests, "ts", "service", "method", "uri", "status")
    labelled = rows.select(utc_day("ts").alias("day"), "service", "status",
                           endpoint_label(F.col("service"), F.col("method"), F.col("uri"))
                           .alias("endpoint"))
    return labelled.groupBy("day", "service", "endpoint").agg(
        F.count(F.lit(1)).alias("request_count"), *_errors())


def social_signin_summary(api_requests: DataFrame) -> DataFrame:
    """Social sign-in attempts by stage, provider as logged and outcome of the checks."""
    rows = (distinct_requests(api_requests, "service", "method", "provider", "has_code")
            .where((F.col("service") == "social") & F.col("method").isin("GET", "POST")))
    provider = F.col("provider")
    supported = provider.isin("google", "facebook")
    outcome = (F.when(F.col("method") == "GET",
                      F.when(provider.isNull(), "missing_provider")
                      .when(~supported, "unsupported_provider")
                      .otherwise("forwarded"))
               .otherwise(F.when(provider.isNull() | F.col("has_code").isNull(), "missing_data")
                          .when(~supported, "unsupported_provider")
                          .otherwise("forwarded")))
    stage = F.when(F.col("method") == "GET", "start").otherwise("callback")
    return (rows.select(stage.alias("stage"), "provider", outcome.alias("outcome"))
            .groupBy("stage", "provider", "outcome").agg(F.count(F.lit(1)).alias("attempts")))


def api_latency_percentiles(api_requests: DataFrame) -> DataFrame:
    """Daily nearest-rank p50, p95 and p99 and the maximum of duration_ms per endpoint."""
    rows = distinct_requests(api_requests, "ts", "service", "method", "uri", "duration_ms")
    labelled = rows.select(utc_day("ts").alias("day"), "duration_ms",
                           endpoint_label(F.col("service"), F.col("method"), F.col("uri"))
                           .alias("endpoint"))
    summary = nearest_rank_summary(labelled, ["day", "endpoint"], "duration_ms",
                                   {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99})
    return summary.select("day", "endpoint", F.col("n").alias("request_count"),
                          F.col("p50_ms").cast("int"), F.col("p95_ms").cast("int"),
                          F.col("p99_ms").cast("int"), F.col("max").cast("int").alias("max_ms"))


def api_error_rate_hourly(api_requests: DataFrame) -> DataFrame:
    """Hourly requests, client and server errors and the server error rate per service."""
    rows = distinct_requests(api_requests, "ts", "service", "status")
    return (rows.groupBy(utc_hour("ts").alias("hour"), "service")
            .agg(F.count(F.lit(1)).alias("request_count"), *_errors())
            .withColumn("error_rate",
                        (F.col("server_errors") / F.col("request_count")).cast("double")))


def user_api_activity(api_requests: DataFrame) -> DataFrame:
    """Per authenticated user: requests, use of the token routes, failures, first and last seen."""
    rows = (distinct_requests(api_requests, "ts", "service", "method", "uri", "status",
                              "user_id")
            .where(F.col("user_id").isNotNull()))
    endpoint = endpoint_label(F.col("service"), F.col("method"), F.col("uri"))
    labelled = rows.withColumn("endpoint", endpoint)
    ep = F.col("endpoint")
    return labelled.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(ep == "venues.dashboard").alias("dashboard_requests"),
        F.count_if(ep == "venues.mine").alias("mine_requests"),
        F.count_if(ep == "venues.create").alias("create_requests"),
        F.count_if(ep == "venues.update").alias("update_requests"),
        F.count_if(F.col("status") >= 400).alias("failed_requests"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


def labelled_request_log(api_requests: DataFrame) -> DataFrame:
    """The deduplicated, labelled request log, one row per request id, with its UTC day."""
    rows = distinct_requests(api_requests, "ts", "service", "method", "uri", "status",
                             "duration_ms")
    return rows.select(
        "request_id", "ts", utc_day("ts").alias("day"), "service", "method",
        endpoint_label(F.col("service"), F.col("method"), F.col("uri")).alias("endpoint"),
        "status", "duration_ms")
