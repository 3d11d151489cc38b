"""Streams that recount the visitors or venues of a micro-batch, over hand-written posts."""

import os
import tempfile

from tests.tables import make, ts
from venuelake.streaming import counts
from venuelake.streaming.io import stream_table


def posts(*rows):
    """Made-up posts: request id, time on one day, body."""
    return [{"request_id": i, "received_at": at and ts(f"2026-01-01 {at}+00:00"), "body": body} for i, at, body in rows]


def by(user, page="/venues/1"):
    return f'{{"page": "{page}", "user_id": {user}}}'


def run(spark, batches, job, table):
    """The table's rows after each batch, and how many state entries each batch updated."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, root, tables, updated = os.path.join(folder, "in"), os.path.join(folder, "out"), [], []
    for rows in batches:
        make(spark, "page_view_requests", rows).coalesce(1).write.mode("append").parquet(source)
        stream = stream_table(spark, source, "page_view_requests", pattern="*.parquet")
        query = job(stream, root, os.path.join(folder, "ckpt"))
        query.awaitTermination()
        updated += [p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["numInputRows"]]
        tables.append(sorted(tuple(x.strftime("%H:%M") if hasattr(x, "hour") else x for x in r)
                             for r in table(spark, root).collect()))
    return tables, updated


# Ids and times are missing or come twice, and bodies are broken, on purpose.
BATCHES = [
    posts((1, "10:00", by(5)), (1, "10:00", by(5)), (2, "10:50", by(5)), (3, "10:00", by(6)), (None, "12:00", by(7)),
          (4, "09:00", None), (5, "09:00", '{"session_id": ""}'), (6, None, by(5)), (7, "10:00", by(8))),
    # View 8 joins two sessions, an earlier copy gives view 3 to another visitor, a post without an id comes again.
    posts((8, "10:25", by(5)), (3, "09:55", by(5)), (9, "15:00", by(6)), (None, "13:00", by(7)), (10, "15:00", "not json")),
    posts((11, "20:00", by(6)), (1, "23:00", by(9)), (None, "11:00", by(7))),
]
# Request ids in each batch.
IDS = [8, 5, 3]


def test_sessions_of_touched_visitors(spark):
    tables, updated = run(spark, BATCHES, counts.session_windows_stream, counts.sessions_table)
    assert tables == [
        [("u5", "10:00", "10:00", 1), ("u5", "10:50", "10:50", 1), ("u6", "10:00", "10:00", 1), ("u7", "12:00", "12:00", 1),
         ("u8", "10:00", "10:00", 1)],
        [("u5", "09:55", "10:50", 4), ("u6", "15:00", "15:00", 1), ("u7", "12:00", "12:00", 1), ("u8", "10:00", "10:00", 1)],
        [("u5", "09:55", "10:50", 4), ("u6", "15:00", "15:00", 1), ("u6", "20:00", "20:00", 1), ("u7", "11:00", "11:00", 1),
         ("u8", "10:00", "10:00", 1)]]
    assert updated == IDS  # a batch is computed once


def test_hourly_views_of_touched_venues(spark):
    venues = make(spark, "venues", [{"venue_id": 1}, {"venue_id": 2}])
    batches = [[*BATCHES[0], *posts((20, "10:10", by(5, "/venues/2")), (21, "10:10", by(5, "/venues/3")), (22, "10:10", by(5, "/")))],
               posts((23, "10:20", by(5, "/venues/2")), (25, "09:10", by(5, "/venues/2")), (None, "13:00", by(7)), (24, "10:00", None)),
               BATCHES[2]]

    def job(stream, root, checkpoint):
        return counts.venue_views_hourly_stream(stream, venues, root, checkpoint)

    tables, updated = run(spark, batches, job, counts.hourly_views_table)
    assert tables == [
        [(1, "10:00", 4), (1, "12:00", 1), (2, "10:00", 1)],
        [(1, "10:00", 4), (1, "12:00", 1), (2, "09:00", 1), (2, "10:00", 2)],
        [(1, "10:00", 4), (1, "11:00", 1), (1, "20:00", 1), (2, "09:00", 1), (2, "10:00", 2)]]
    assert updated == [11, 4, 3]  # a batch is computed once
