"""Fixed schemas and readers for the marketplace tables.

Tables are read with an explicit schema, never inferred, so a stray file can
not change a column's type and the Parquet reader prunes to the columns a job
selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _schema(("user_id", LONG), ("email", STR), ("full_name", STR),
                ("auth_provider", STR), ("role", STR), ("city", STR),
                ("created_at", TS))

VENUES = _schema(("venue_id", LONG), ("owner_id", LONG), ("name", STR),
                 ("city", STR), ("address", STR), ("category", STR),
                 ("capacity", INT), ("price_per_hour", T.DecimalType(10, 2)),
                 ("is_featured", T.BooleanType()),
                 ("amenities", T.ArrayType(STR, True)), ("description", STR),
                 ("created_at", TS), ("updated_at", TS))

PAGE_VIEW_REQUESTS = _schema(("request_id", LONG), ("received_at", TS),
                             ("body", STR))

PAYMENT = _schema(("method", STR), ("paid_at", TS), ("fee", T.DecimalType(10, 2)))

BOOKINGS = _schema(("booking_id", LONG), ("venue_id", LONG), ("user_id", LONG),
                   ("created_at", TS), ("event_date", T.DateType()),
                   ("hours", INT), ("guests", INT),
                   ("amount", T.DecimalType(18, 2)), ("currency", STR),
                   ("status", STR), ("payment", PAYMENT), ("note", STR))

REVIEWS = _schema(("review_id", LONG), ("venue_id", LONG), ("user_id", LONG),
                  ("booking_id", LONG), ("rating", INT), ("title", STR),
                  ("comment", STR), ("created_at", TS))

REGISTRATIONS = _schema(("request_id", LONG), ("received_at", TS),
                        ("user_id", LONG), ("email", STR), ("full_name", STR),
                        ("auth_provider", STR))

VENUE_CHANGES = _schema(("request_id", LONG), ("received_at", TS),
                        ("action", STR), ("venue_id", LONG), ("caller_id", LONG),
                        ("name", STR), ("city", STR), ("category", STR),
                        ("capacity", INT),
                        ("price_per_hour", T.DecimalType(10, 2)),
                        ("description", STR))

API_REQUESTS = _schema(("request_id", LONG), ("ts", TS), ("service", STR),
                       ("method", STR), ("uri", STR), ("status", INT),
                       ("duration_ms", INT), ("user_id", LONG),
                       ("provider", STR), ("has_code", T.BooleanType()))

BOOKING_STATUS_CHANGES = _schema(("change_id", LONG), ("booking_id", LONG),
                                 ("changed_at", TS), ("status", STR))

PAGE_VIEWS = _schema(("view_id", LONG), ("ts", TS), ("page", STR),
                     ("user_id", LONG), ("session_id", STR))

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "venues": VENUES,
    "page_view_requests": PAGE_VIEW_REQUESTS,
    "bookings": BOOKINGS,
    "reviews": REVIEWS,
    "registrations": REGISTRATIONS,
    "venue_changes": VENUE_CHANGES,
    "api_requests": API_REQUESTS,
    "booking_status_changes": BOOKING_STATUS_CHANGES,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (one Parquet file or folder)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the input tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
