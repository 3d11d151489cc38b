"""Statistics, dashboards, rankings and change feeds on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.tables import make, page_views, ts
from venuelake.operators import catalog, changes, stats

T0 = ts("2025-03-01 10:00:00")


@pytest.fixture(scope="module")
def shop(spark):
    # A made-up marketplace: owners 10 (two venues), 11 (none), 12 (one venue without facts).
    users = make(spark, "users", [
        {"user_id": 10, "email": "A@x.it", "role": "owner", "auth_provider": "password", "created_at": T0},
        {"user_id": 11, "email": "b@x.it", "role": "owner", "auth_provider": "password", "created_at": T0},
        {"user_id": 12, "email": "c@x.it", "role": "owner", "auth_provider": "google", "created_at": T0},
        {"user_id": 13, "email": " a@X.it ", "role": "customer", "auth_provider": "password", "created_at": T0},
    ])
    venues = make(spark, "venues", [
        {"venue_id": 2, "owner_id": 10, "name": "Due", "city": "Roma", "is_featured": True,
         "category": "villa", "amenities": [], "created_at": T0, "updated_at": T0},
        {"venue_id": 1, "owner_id": 10, "name": "Uno", "city": " roma ", "is_featured": False,
         "category": "loft", "amenities": ["wifi"], "created_at": T0, "updated_at": T0},
        {"venue_id": 3, "owner_id": 12, "name": "Tre", "city": None, "is_featured": None,
         "category": "loft", "amenities": [], "created_at": T0, "updated_at": T0},
        {"venue_id": 4, "owner_id": 13, "name": "Quattro", "city": "Milano", "is_featured": False,
         "category": "villa", "amenities": [], "created_at": T0, "updated_at": T0},
    ])
    views = page_views(spark, [
        {"view_id": 1, "ts": T0, "page": "/venues/1", "user_id": 13, "session_id": "s1"},
        {"view_id": 2, "ts": T0, "page": "/venues/1", "user_id": 13, "session_id": "s1"},
        {"view_id": 3, "ts": T0, "page": "/venues/1", "user_id": None, "session_id": ""},
        {"view_id": 4, "ts": T0, "page": "/venues/2", "user_id": None, "session_id": None},
        {"view_id": 5, "ts": T0, "page": "/venues/99", "user_id": 5, "session_id": "s9"},
        {"view_id": 6, "ts": T0, "page": "/venues/4?x", "user_id": 5, "session_id": "s9"},
        {"view_id": 7, "ts": T0, "page": "", "user_id": None, "session_id": None},
    ])
    bookings = make(spark, "bookings", [
        {"booking_id": 1, "venue_id": 1, "user_id": 13, "created_at": T0, "amount": Decimal("10.50"),
         "currency": "EUR", "status": "confirmed", "event_date": dt.date(2025, 4, 1), "hours": 1, "guests": 2},
        {"booking_id": 2, "venue_id": 1, "user_id": 13, "created_at": T0, "amount": None,
         "currency": "eur", "status": "pending", "event_date": dt.date(2025, 4, 1), "hours": 1, "guests": 2},
        {"booking_id": 3, "venue_id": 77, "user_id": 13, "created_at": T0, "amount": Decimal("5.00"),
         "currency": "CHF", "status": "completed", "event_date": dt.date(2025, 4, 1), "hours": 1, "guests": 2},
    ])
    reviews = make(spark, "reviews", [
        {"review_id": 1, "venue_id": 1, "user_id": 13, "rating": 4, "created_at": T0},
        {"review_id": 2, "venue_id": 1, "user_id": 13, "rating": 5, "created_at": T0},
        {"review_id": 3, "venue_id": 77, "user_id": 13, "rating": 1, "created_at": T0},
    ])
    return users, venues, views, bookings, reviews


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_venue_stats_no_fan_out(shop):
    users, venues, views, bookings, reviews = shop
    got = by_key(stats.venue_stats(venues, views, bookings, reviews), "venue_id")
    assert set(got) == {1, 2, 3, 4}
    one = got[1]
    assert (one["view_count"], one["unique_users"], one["unique_sessions"]) == (3, 1, 2)
    assert (one["booking_count"], one["revenue"], one["review_count"]) == (2, Decimal("10.50"), 2)
    assert one["avg_rating"] == 4.5
    assert got[3]["view_count"] == 0 and got[3]["revenue"] == Decimal("0.00")
    assert got[3]["avg_rating"] is None
    assert got[4]["view_count"] == 0


def test_platform_stats_counts_everything(shop, spark):
    users, venues, views, bookings, reviews = shop
    row = stats.platform_stats(users, venues, views, bookings, reviews).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.user_count, r.venue_count, r.view_count, r.unique_users, r.unique_sessions) == (4, 4, 7, 2, 3)
    assert (r.booking_count, r.revenue, r.review_count) == (3, Decimal("15.50"), 3)
    assert abs(r.avg_rating - 10 / 3) < 1e-12


def test_platform_stats_empty_tables(shop):
    users, venues, views, bookings, reviews = shop
    empty = [df.limit(0) for df in shop]
    rows = stats.platform_stats(*empty).collect()
    assert len(rows) == 1
    assert rows[0].view_count == 0 and rows[0].revenue == Decimal("0.00")
    assert rows[0].avg_rating is None


def test_owner_dashboard(shop):
    users, venues, views, bookings, reviews = shop
    got = by_key(stats.owner_dashboard(users, venues, views, bookings, reviews), "owner_id")
    assert set(got) == {10, 11, 12}
    assert got[10]["success"] and got[10]["venue_id"] == 1 and got[10]["view_count"] == 3
    assert not got[11]["success"] and got[11]["message"] == "no_venue"
    assert got[11]["view_count"] is None
    assert got[12]["venue_id"] == 3 and got[12]["view_count"] == 0


def test_popular_venues_limits(shop):
    users, venues, views, bookings, reviews = shop
    top = [(r.venue_id, r.view_count, r.rank) for r in
           stats.popular_venues(venues, views, limit=6).collect()]
    assert top == [(1, 3, 1), (2, 1, 2), (3, 0, 3), (4, 0, 4)]
    assert stats.popular_venues(venues, views, limit=0).count() == 0
    assert [r.venue_id for r in stats.popular_venues(venues, views, limit=3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        stats.popular_venues(venues, views, limit=-1)


def test_popular_by_city_groups_spellings(shop):
    users, venues, views, bookings, reviews = shop
    rows = stats.popular_venues_by_city(venues, views).collect()
    roma = sorted((r.rank, r.venue_id) for r in rows if r.city_key == "roma")
    assert roma == [(1, 1), (2, 2)]
    assert [r.venue_id for r in rows if r.city_key is None] == [3]


def test_list_venues(shop):
    users, venues, views, bookings, reviews = shop
    got = catalog.list_venues(venues, {"category": ["villa", "loft"], "is_featured": False})
    assert [r.venue_id for r in got.collect()] == [1, 4]
    assert [r.venue_id for r in catalog.list_venues(venues, limit=2, offset=1).collect()] == [2, 3]
    with pytest.raises(ValueError):
        catalog.list_venues(venues, {"nope": 1})
    with pytest.raises(ValueError):
        catalog.list_venues(venues, limit=-1)


def test_venues_by_id(shop, spark):
    users, venues, views, bookings, reviews = shop
    ids = spark.createDataFrame([("001",), ("+1",), ("2.9",), ("abc",), (None,), ("1e0",)],
                                "venue_id string")
    assert sorted(r.venue_id for r in catalog.venues_by_id(venues, ids).collect()) == [1, 2]


def test_register_users(shop, spark):
    users = shop[0]
    # Made-up sign-up requests.
    regs = make(spark, "registrations", [
        {"request_id": 1, "received_at": ts("2025-05-01 09:00:00"), "user_id": 100, "email": " New@X.it\t",
         "full_name": "N", "auth_provider": "password"},
        {"request_id": 2, "received_at": ts("2025-05-01 09:00:00"), "user_id": 101, "email": "new@x.it",
         "full_name": "N2", "auth_provider": "password"},
        {"request_id": 3, "received_at": ts("2025-05-01 08:00:00"), "user_id": 102, "email": "a@x.it",
         "full_name": "A", "auth_provider": "google"},
        {"request_id": 4, "received_at": ts("2025-05-01 08:00:00"), "user_id": 103, "email": "no-at",
         "full_name": "B", "auth_provider": "google"},
        {"request_id": 5, "received_at": ts("2025-05-01 08:00:00"), "user_id": 104, "email": "  ",
         "full_name": "C", "auth_provider": "google"},
        {"request_id": 6, "received_at": ts("2025-05-01 08:00:00"), "user_id": 105, "email": "a b@x.it",
         "full_name": "D", "auth_provider": "google"},
    ])
    outcomes = {r.request_id: r.outcome for r in changes.registration_outcomes(users, regs).collect()}
    assert outcomes == {1: "registered", 2: "repeated", 3: "already_registered", 4: "invalid_email",
                        5: "missing_email", 6: "invalid_email"}
    after = changes.register_users(users, regs)
    new = {r.user_id: r for r in after.collect() if r.user_id >= 100}
    assert list(new) == [100] and new[100].email == "new@x.it" and new[100].role == "customer"
    again = changes.register_users(after, regs)
    assert again.count() == after.count()


def test_venue_changes(shop, spark):
    users, venues = shop[0], shop[1]
    # Made-up change requests: creates and partial patches from owners and others.
    feed = make(spark, "venue_changes", [
        {"request_id": 1, "received_at": ts("2025-06-01 10:00:00"), "action": "create", "venue_id": 50,
         "caller_id": 13, "name": "Cinquanta", "city": "Pisa"},
        {"request_id": 2, "received_at": ts("2025-06-01 10:00:00"), "action": "create", "venue_id": 50,
         "caller_id": 12, "name": "Doppio"},
        {"request_id": 3, "received_at": ts("2025-06-01 10:00:00"), "action": "create", "venue_id": 1,
         "caller_id": 12, "name": "Esiste"},
        {"request_id": 4, "received_at": ts("2025-06-01 10:00:00"), "action": "create", "venue_id": 51,
         "caller_id": 999, "name": "Ignoto"},
        {"request_id": 5, "received_at": ts("2025-06-01 10:00:00"), "action": "create", "venue_id": 52,
         "caller_id": 13, "name": "  "},
        {"request_id": 6, "received_at": ts("2025-06-02 10:00:00"), "action": "update", "venue_id": 1,
         "caller_id": 10, "name": "Uno bis", "capacity": 30},
        {"request_id": 7, "received_at": ts("2025-06-02 10:00:00"), "action": "update", "venue_id": 1,
         "caller_id": 10, "name": " ", "city": "Napoli"},
        {"request_id": 8, "received_at": ts("2025-06-03 10:00:00"), "action": "update", "venue_id": 1,
         "caller_id": 13, "name": "Rubato"},
        {"request_id": 9, "received_at": ts("2025-06-04 10:00:00"), "action": "update", "venue_id": 50,
         "caller_id": 13, "category": "villa"},
        {"request_id": 10, "received_at": ts("2025-06-04 10:00:00"), "action": "update", "venue_id": 60,
         "caller_id": 13, "category": "villa"},
        {"request_id": 11, "received_at": ts("2025-06-05 10:00:00"), "action": "update", "venue_id": 2,
         "caller_id": 10},
    ])
    outcomes = {r.request_id: r.outcome for r in
                changes.venue_change_outcomes(venues, users, feed).collect()}
    assert outcomes == {1: "created", 2: "repeated", 3: "exists", 4: "unknown_caller",
                        5: "missing_name", 6: "applied", 7: "applied", 8: "not_owner",
                        9: "applied", 10: "unknown_venue", 11: "empty_patch"}
    after = by_key(changes.apply_venue_changes(venues, users, feed), "venue_id")
    assert set(after) == {1, 2, 3, 4, 50}
    assert after[1]["name"] == "Uno bis" and after[1]["city"] == "Napoli" and after[1]["capacity"] == 30
    assert after[50]["owner_id"] == 13 and after[50]["category"] == "villa"
    assert after[50]["amenities"] == [] and after[50]["is_featured"] is False
    assert after[2]["updated_at"] == ts("2025-06-05 10:00:00")
    again = changes.apply_venue_changes(changes.apply_venue_changes(venues, users, feed), users, feed)
    assert sorted(map(str, again.collect())) == sorted(
        map(str, changes.apply_venue_changes(venues, users, feed).collect()))
    history = changes.venue_history(venues, users, feed)
    current = {r.venue_id: r for r in history.where("is_current").collect()}
    assert current[1].name == "Uno bis" and current[1].city == "Napoli"
    assert [r.version for r in history.where("venue_id = 1").orderBy("version").collect()] == [0, 1, 2]
    as_of = {r.venue_id: r for r in
             changes.venue_snapshot_as_of(history, ts("2025-06-02 09:00:00")).collect()}
    assert 50 in as_of and as_of[1].name == "Uno" and as_of[50].category is None
