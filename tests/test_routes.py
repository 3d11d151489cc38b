"""Numeric ids, endpoint labels and social sign-in outcomes."""

from pyspark.sql import functions as F

from venuelake.functions.ids import resolve_numeric_id, venue_page_id
from venuelake.operators.traffic import endpoint_label, social_signin_summary

# Made-up raw ids as a client might send them in a path.
IDS = [("7", 7), ("007", 7), ("+7", 7), ("1.9", 1), ("-1.9", -1), (".5", 0), ("1e2", 100),
       (" 7", 7), ("7.", 7), ("1.5e1", 15), ("abc", None), ("3abc", None), ("0x1A", None),
       ("NaN", None), ("1d", None), ("", None), (None, None), ("99999999999999999999", None),
       ("9223372036854775807", 9223372036854775807), ("7 ", None), ("+", None), (".", None)]


def test_resolve_numeric_id(spark):
    df = spark.createDataFrame([(r,) for r, _ in IDS], "raw string")
    got = [r[0] for r in df.select(resolve_numeric_id(F.col("raw"))).collect()]
    assert got == [want for _, want in IDS]


def test_venue_page_rule(spark):
    pages = ["/venues/12", "/venues/007", "/Venues/12", "/venues/12/", "/venues/12?x=1",
             "https://x.com/venues/12", "/venues/", "/venues/12/reviews", "/venues/-1"]
    df = spark.createDataFrame([(p,) for p in pages], "page string")
    got = [r[0] for r in df.select(venue_page_id(F.col("page"))).collect()]
    assert got == [12, 7, None, None, None, None, None, None, None]


# Made-up requests: (service, method, uri, expected endpoint).
LABELS = [
    ("main", "OPTIONS", "/anything", "preflight"),
    ("main", "GET", "/api/venues/", "venues.list"),
    ("main", "POST", "/api/venues", "venues.create"),
    ("main", "GET", "/api/venues/7/reviews", "venues.get"),
    ("main", "GET", "/api/venues/api/7", "venues.get"),
    ("main", "PUT", "/api/venues/007", "venues.update"),
    ("main", "DELETE", "/api/venues/7", "method_not_allowed"),
    ("main", "DELETE", "/api/venues/abc", "not_found"),
    ("main", "POST", "/api/auth", "not_found"),
    ("main", "GET", "/api/bookings", "not_found"),
    ("main", "POST", "/api/auth/login", "auth.login"),
    ("main", "GET", "/api/auth/login", "method_not_allowed"),
    ("main", "GET", "/api/venues/featured?x=1", "venues.featured"),
    ("main", "POST", "/api/venues/featured", "method_not_allowed"),
    ("main", "GET", "/api/venues/my-venue", "venues.mine"),
    ("main", "GET", "/api/venues/dashboard-stats", "venues.dashboard"),
    ("main", "GET", "/api/Venues/7", "not_found"),
    ("main", "GET", "/api/venues/1e2", "venues.get"),
    ("analytics", "POST", "/api/analytics/platform", "not_found"),
    ("analytics", "PUT", "/api/analytics/nope", "method_not_allowed"),
    ("analytics", "GET", "/api/analytics/popular-venues?limit=3", "analytics.popular"),
    ("analytics", "GET", "/api/analytics/platform/", "analytics.platform"),
    ("analytics", "POST", "/api/analytics/page-view", "analytics.page_view"),
    ("social", "GET", "/whatever", "social.start"),
    ("social", "POST", "/", "social.callback"),
    ("social", "PUT", "/", "method_not_allowed"),
]


def test_endpoint_labels(spark):
    df = spark.createDataFrame([c[:3] for c in LABELS], "service string, method string, uri string")
    got = [r[0] for r in df.select(endpoint_label(F.col("service"), F.col("method"),
                                                  F.col("uri"))).collect()]
    assert got == [c[3] for c in LABELS]


def test_social_outcomes(spark):
    # Made-up sign-in attempts.
    rows = [(1, "social", "GET", None, None), (2, "social", "GET", "", None),
            (3, "social", "GET", "Google", None), (4, "social", "GET", "google", None),
            (5, "social", "POST", "other", None), (6, "social", "POST", "other", True),
            (7, "social", "POST", "google", False), (7, "social", "POST", "google", False),
            (8, "main", "GET", "google", None)]
    df = spark.createDataFrame(rows, "request_id long, service string, method string, "
                                     "provider string, has_code boolean")
    got = {(r.stage, r.provider, r.outcome): r.attempts
           for r in social_signin_summary(df).collect()}
    assert got == {("start", None, "missing_provider"): 1,
                   ("start", "", "unsupported_provider"): 1,
                   ("start", "Google", "unsupported_provider"): 1,
                   ("start", "google", "forwarded"): 1,
                   ("callback", "other", "missing_data"): 1,
                   ("callback", "other", "unsupported_provider"): 1,
                   ("callback", "google", "forwarded"): 1}
