"""Page-view body parsing: the posting endpoint's defaults and the strict JSON rules."""

import pytest
from pyspark.sql import functions as F

from venuelake.operators.ingest import parse_page_view_requests, record_page_views

# (body, page, user_id, session_id); bodies are made up for the test.
CASES = [
    ('{"page":"/a","user_id":7,"session_id":"s"}', "/a", 7, "s"),
    ("{}", "", None, None),
    ('{"page":null}', "", None, None),
    ('{"Page":"/a"}', "", None, None),
    ("", "", None, None),
    ("not json", "", None, None),
    ("null", "", None, None),
    ('[{"page":"/a"}]', "", None, None),
    ('{"page":"/a","user_id":', "", None, None),
    ("{'page':'/a'}", "", None, None),
    ('{"page":"/a","page":"/b"}', "/b", None, None),
    ('{"page":0,"user_id":0,"session_id":""}', "0", 0, ""),
    ('{"page":"/a","user_id":"7"}', "/a", 7, None),
    ('{"page":"/a","user_id":"abc"}', "/a", None, None),
    ('{"page":"/a"} x', "", None, None),
    ('{"a":1}] []', "", None, None),
    ('{"page":"/a"}}', "", None, None),
    ('{"page":"/a"},{"b":2}', "", None, None),
    ('  {"page":"/a"}\n', "/a", None, None),
    ('{"page":"/a","user_id":12.0}', "/a", 12, None),
    ('{"page":"/a","user_id":1.5}', "/a", None, None),
    ('{"page":"/a","user_id":"+5"}', "/a", 5, None),
    ('{"page":"/a","user_id":"12.0"}', "/a", None, None),
    ('{"page":"/a","user_id":99999999999999999999}', "/a", None, None),
    ('{"page":"/a","user_id":"99999999999999999999"}', "/a", None, None),
    ('{"page":true,"user_id":[1]}', "", None, None),
    ('{"page":{"x":1},"session_id":5}', "", None, None),
    ('{"page":"/a\\u00e9","session_id":"s"}', "/aé", None, "s"),
    ('{"page":"a\nb"}', "", None, None),
    ('{"page":NaN}', "", None, None),
    (None, "", None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, body) for i, (body, *_rest) in enumerate(CASES)]
    df = (spark.createDataFrame(rows, "request_id long, body string")
          .withColumn("received_at", F.current_timestamp()))
    return {r["request_id"]: r for r in parse_page_view_requests(df).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_body_fields(parsed, index):
    body, page, user_id, session_id = CASES[index]
    row = parsed[index]
    assert (row["page"], row["user_id"], row["session_id"]) == (page, user_id, session_id), body


def test_string_user_id_flag(parsed):
    flags = {CASES[i][0]: r["user_id_is_string"] for i, r in parsed.items()}
    assert flags['{"page":"/a","user_id":"7"}'] is True
    assert flags['{"page":"/a","user_id":"abc"}'] is True
    assert flags['{"page":"/a","user_id":7,"session_id":"s"}'] is False


def test_copies_collapse_to_earliest(spark):
    # Made-up posts: one request logged twice, the redelivery later.
    rows = [(1, "2025-01-01 10:00:05", '{"page":"/venues/1","user_id":3}'),
            (1, "2025-01-01 10:00:00", '{"page":"/venues/1","user_id":3}'),
            (1, "2025-01-01 10:00:00", '{"page":"/venues/1","user_id":3}'),
            (2, "2025-01-01 11:00:00", "junk")]
    df = spark.createDataFrame(rows, "request_id long, received_at string, body string") \
        .withColumn("received_at", F.to_timestamp("received_at"))
    out = {r["view_id"]: r for r in record_page_views(df).collect()}
    assert len(out) == 2
    assert str(out[1]["ts"]) == "2025-01-01 10:00:00"
    assert out[1]["page"] == "/venues/1" and out[1]["user_id"] == 3
    assert out[2]["page"] == "" and out[2]["user_id"] is None


def test_rerun_with_more_copies_changes_nothing(spark, small_dir):
    from venuelake.sources.tables import read_table
    requests = read_table(spark, small_dir, "page_view_requests")
    once = record_page_views(requests)
    twice = record_page_views(requests.unionByName(requests))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
