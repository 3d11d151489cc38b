"""Removal of the personal data of accounts that nobody uses any more."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.text import normalize_email

PERSONAL = ("email", "full_name", "city")


def anonymise_inactive_users(users: DataFrame, venues: DataFrame, page_views: DataFrame, bookings: DataFrame,
                             reviews: DataFrame, api_requests: DataFrame, cutoff) -> DataFrame:
    """All ``users`` with ``anonymised``; those inactive since ``cutoff`` lose their personal data.

    Owners of venues, accounts created since then and those with any activity since then stay as
    they are.  Ids stay, so facts still join.
    """
    facts = [(page_views, "ts"), (api_requests, "ts"), (bookings, "created_at"), (reviews, "created_at")]
    recent = [df.where(F.col(at) >= F.lit(cutoff)).select("user_id") for df, at in facts]
    used = (reduce(DataFrame.unionByName, [*recent, venues.select(F.col("owner_id").alias("user_id"))])
            .distinct().withColumn("used", F.lit(True)))
    inactive = F.col("used").isNull() & F.coalesce(F.col("created_at") < F.lit(cutoff), F.lit(False))
    columns = [c for c in users.columns if c != "anonymised"]
    return (users.join(used, "user_id", "left").withColumn("anonymised", inactive)
            .select(*[F.when(~F.col("anonymised"), F.col(c)).alias(c) if c in PERSONAL else c for c in columns], "anonymised"))


def registrations_without_erased(registrations: DataFrame, users: DataFrame, anonymised: DataFrame) -> DataFrame:
    """``registrations`` but those whose email belonged to anonymised accounts only.

    ``users`` has the emails that ``anonymised`` lacks.
    """
    emails = (users.select("user_id", "email").join(anonymised.select("user_id", "anonymised"), "user_id")
              .groupBy(normalize_email(F.col("email")).alias("key")).agg(F.every("anonymised").alias("erased")))
    erased = emails.where("erased and key is not null").select("key")
    return registrations.join(erased, normalize_email(F.col("email")) == F.col("key"), "left_anti")
