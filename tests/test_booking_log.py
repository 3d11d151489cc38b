"""Jobs over bookings and their status log, on small hand-written tables."""

import os
import tempfile
from decimal import Decimal

from tests.tables import make, page_views, ts
from venuelake.operators import booking_log, prices, retention, search
from venuelake.streaming.io import stream_table
from venuelake.streaming.reminders import reminders_table, unanswered_bookings_stream

VENUES = [{"venue_id": 1, "owner_id": 7}, {"venue_id": 2, "owner_id": 7}]


def log(*rows):
    return [dict(zip(("change_id", "booking_id", "changed_at", "status"), (i, b, ts(f"2026-{at}+00:00"), s)))
            for i, (b, at, s) in enumerate(rows)]


def bookings(spark, *rows):
    names = ("booking_id", "venue_id", "user_id", "created_at", "amount", "currency", "payment")
    return make(spark, "bookings", [dict(zip(names, (b, v, u, ts(f"2026-{at}+00:00"), *rest))) for b, v, u, at, *rest in rows])


def test_a_refund_restores_the_balance_and_later_months_change_nothing(spark):
    money = (Decimal(100), " eur", ("card", None, Decimal(3)))
    booked = bookings(spark, (1, 1, 5, "01-01 00:00", *money), (2, 2, 5, "01-01 00:00", *money), (3, 1, 5, "01-01 00:00", None, "EUR", None))
    rows = log((1, "01-05 10:00", "refunded"), (1, "01-31 23:59", "completed"), (2, "02-01 00:00", "completed"),
               (1, "03-01 00:00", "refunded"), (1, "03-02 00:00", "completed"), (1, "03-03 00:00", "refunded"), (3, "03-04 00:00", "completed"))

    def statements(changes):
        df = booking_log.owner_monthly_statements(make(spark, "venues", VENUES), booked, make(spark, "booking_status_changes", changes))
        return [(r.month.month, r.completed, r.refunded, int(r.net), int(r.balance)) for r in df.orderBy("month").collect()]

    expected = [(1, 1, 0, 97, 97), (2, 1, 0, 97, 194), (3, 1, 1, -97, 97)]
    assert statements(rows + rows[:3]) == expected  # copies of lines change nothing
    assert statements(rows[:3]) == expected[:2]


def test_answers_before_the_booking_are_ignored(spark):
    booked = bookings(spark, (1, 1, 5, "01-02 00:00"), (2, 1, 5, "01-02 00:00"), (3, 1, 5, "01-02 00:00"))
    rows = log((1, "01-01 00:00", "cancelled"), (1, "01-02 00:01", "confirmed"), (2, "01-02 00:03", "cancelled"))
    got = booking_log.owner_response_times(make(spark, "venues", VENUES), booked, make(spark, "booking_status_changes", rows)).first()
    assert got[:] == (7, 3, 1, 1, 1, 60.0, 180.0, 120.0)


def test_both_ends_of_the_attribution_range_count(spark):
    booked = bookings(spark, (1, 1, 5, "02-01 12:00"), (2, 1, 6, "02-01 12:00"), (3, 1, 9, "02-01 12:00"))
    views = [(1, "01-02 12:00:00", "/?ref=First", 5, None), (2, "01-02 11:59:59.999999", "/?ref=early", 5, None),
             (3, "02-01 12:00:00", "/?utm_source=b&utm_medium=Ads", 5, None), (4, "02-01 12:00:00", "/?ref=tie", None, "s"),
             (5, "02-01 12:00:00.000001", "/?ref=after", 5, None), (6, "01-20 00:00:00", "/", 5, "s"), (7, "03-20 00:00:00", "/", 6, "s"),
             (8, "01-20 00:00:00", "/?ref=nobody", None, ""), (9, "01-20 00:00:00", "/", 9, "")]
    df = page_views(spark, [dict(zip(("view_id", "ts", "page", "user_id", "session_id"), (i, ts(f"2026-{at}+00:00"), *rest)))
                            for i, at, *rest in views])
    got = {r.booking_id: (r.touches, r.first_source, r.view_id, r.source, r.medium) for r in search.booking_attribution(df, booked).collect()}
    assert got == {1: (3, "first", 4, "tie", None), 2: (1, "tie", 4, "tie", None), 3: (0, None, None, None, None)}


def test_price_periods_with_no_price_and_a_return(spark):
    versions = [(1, v, None if v == 0 else ts(f"2026-01-0{v}+00:00"), p) for v, p in enumerate([None, None, 10, 10, 20, 10, None])]
    history = spark.createDataFrame([(a, b, c, p and Decimal(p)) for a, b, c, p in versions],
                                    "venue_id long, version int, valid_from timestamp, price_per_hour decimal(10,2)")
    booked = bookings(spark, (1, 1, 5, "01-02 00:00"), (2, 1, 5, "01-01 23:59"), (3, 1, 5, "01-06 00:00"), (4, 1, 5, "01-03 00:00"))
    got = prices.venue_price_history(history, booked).orderBy("period").collect()
    assert [(r.period, r.price_per_hour and int(r.price_per_hour), r.bookings, r.booking_share) for r in got] == [
        (0, None, 1, 0.25), (1, 10, 2, 0.5), (2, 20, 0, 0.0), (3, 10, 0, 0.0), (4, None, 1, 0.25)]


def test_erasure_run_on_its_own_output_changes_nothing(spark):
    old, cutoff = ts("2025-01-01+00:00"), ts("2026-01-01+00:00")
    # Accounts made up for this test.
    users = make(spark, "users", [{"user_id": i, "email": e, "full_name": "N", "city": "C", "created_at": old}
                                  for i, e in enumerate(["a@x.it", "B@x.it", "b@x.it", "own@x.it", None])])
    seen = page_views(spark, [{"view_id": 1, "ts": cutoff, "user_id": 2}])
    empty = [make(spark, name, []) for name in ("bookings", "reviews", "api_requests")]
    venues = make(spark, "venues", [{"venue_id": 1, "owner_id": 3}])
    registrations = make(spark, "registrations", [{"request_id": i, "email": e} for i, e in enumerate([" A@x.it", "b@x.it", None, "new@x.it"])])
    for _ in range(2):
        after = retention.anonymise_inactive_users(users, venues, seen, *empty, cutoff)
        registrations = retention.registrations_without_erased(registrations, users, after)
        assert [(r.email, r.full_name, r.anonymised) for r in after.orderBy("user_id").collect()] == [
            (None, None, True), (None, None, True), ("b@x.it", "N", False), ("own@x.it", "N", False), (None, None, True)]
        assert sorted(r.request_id for r in registrations.collect()) == [1, 2, 3]
        users = after


def test_late_answers_withdraw_reminders_across_restarts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, root = os.path.join(folder, "in"), os.path.join(folder, "out")
    booked = bookings(spark, *[(i, i % 3, 5, "01-01 00:00") for i in range(1, 6)])
    batches = [
        (log((1, "01-01 00:00", "pending"), (2, "01-01 00:00", "pending"), (3, "01-02 12:00", "pending")), set()),
        (log((4, "01-03 00:01", "pending")), {1, 2}),  # nobody asked about 1 and 2; the clock reached them
        (log((2, "01-02 00:00", "confirmed"), (3, "01-01 12:00", "pending"), (9, "01-09 00:00", "pending")), {1, 3, 4}),
        (log((3, "01-02 00:00", "cancelled"), (1, "01-03 00:00", "confirmed"), (4, "01-05 00:02", "confirmed"), (5, "01-20 00:00", "pending")), {4}),
    ]
    for i, (rows, expected) in enumerate(batches):
        part = make(spark, "booking_status_changes", rows)
        part.unionByName(part).coalesce(1).write.mode("append").parquet(source)
        stream = stream_table(spark, source, "booking_status_changes", pattern="*.parquet")
        unanswered_bookings_stream(stream, booked, make(spark, "venues", VENUES), root, os.path.join(folder, "ckpt")).awaitTermination()
        got = {r.booking_id: r for r in reminders_table(spark, root).collect()}
        assert set(got) == expected, i
    assert got[4].owner_id == 7 and got[4].answered_at is not None


def test_waits_are_written_in_few_files(spark):
    """Rows without a booking, time or status, unknown bookings and copies are there on purpose."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, root = os.path.join(folder, "in"), os.path.join(folder, "out")
    rows = log(*[(i, f"01-0{1 + i % 3} 00:00", "pending") for i in range(60)], (3, "01-02 00:00", "confirmed"), (6, "01-05 00:00", None),
               (None, "01-01 00:00", "pending"), (9, "01-20 00:00", "cancelled"))
    rows += [{"change_id": 900, "booking_id": 12, "status": "confirmed"}, {"change_id": 901, "booking_id": 70, "status": "pending"}, *rows[:9]]
    make(spark, "booking_status_changes", rows).write.parquet(source)
    booked = bookings(spark, *[(i, i % 3, 5, "01-01 00:00") for i in (*range(1, 16), 70)])
    stream = stream_table(spark, source, "booking_status_changes", pattern="*.parquet")
    unanswered_bookings_stream(stream, booked, make(spark, "venues", VENUES), root, os.path.join(folder, "ckpt")).awaitTermination()
    got = {r.booking_id: (r.owner_id, r.answered_at and r.answered_at.day) for r in reminders_table(spark, root).collect()}
    assert got == {i: (7 if i % 3 else None, 20 if i == 9 else None) for i in range(1, 16) if i != 3}
    days, tasks = 3, int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert days <= len(spark.read.parquet(f"{root}/waits").inputFiles()) < days + tasks


def test_alerts_and_outcomes_of_the_streams(spark):
    from venuelake.streaming import changes, counts
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    requests, feed, root = (os.path.join(folder, x) for x in ("requests", "feed", "out"))
    raised = []
    for errors, fine in ((2, 18), (0, 30)):  # late lines bring the rate of one window down
        first = 100 * len(raised)
        rows = [{"request_id": first + i, "ts": ts("2026-01-01 00:01+00:00"), "service": "main", "status": 500 if i < errors else 200}
                for i in range(errors + fine)]
        make(spark, "api_requests", rows).coalesce(1).write.mode("append").parquet(requests)
        counts.api_error_alerts_stream(stream_table(spark, requests, "api_requests", pattern="*.parquet"), root + "/alerts",
                                       root + "/c1").awaitTermination()
        raised.append([(r.requests, r.server_errors, r.error_rate) for r in counts.error_alerts(spark, root + "/alerts").collect()])
    assert raised == [[(20, 2, 0.1)], []]

    names = ("request_id", "received_at", "action", "venue_id", "caller_id", "name")
    rows = [(1, "update", 9, 5, "early"), (2, "create", 9, 5, "new"), (3, "update", 9, 5, "later"), (4, "update", 9, 6, "other"),
            (5, "create", 9, 5, "again"), (6, "update", 1, None, "x")]
    rows = [dict(zip(names, (i, ts(f"2026-01-01 00:0{i}+00:00"), *rest))) for i, *rest in rows]
    make(spark, "venue_changes", rows).coalesce(1).write.parquet(feed)
    venues, users = make(spark, "venues", VENUES), make(spark, "users", [{"user_id": 5}, {"user_id": 6}])
    changes.venue_changes_stream(stream_table(spark, feed, "venue_changes", pattern="*.parquet"), venues, users, root,
                                 root + "/c2").awaitTermination()
    assert {r.request_id: r.outcome for r in changes.change_outcomes(spark, root).collect()} == {
        1: "unknown_venue", 2: "created", 3: "applied", 4: "not_owner", 5: "repeated", 6: "no_caller"}
    assert changes.catalogue_table(spark, venues, root).where("venue_id = 9").first().name == "later"
