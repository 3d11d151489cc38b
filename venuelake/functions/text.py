"""Text normalisation: city keys, city spellings and e-mail addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nfc(col: Column) -> Column:
    """Unicode NFC form, by the ICU library that comes with Spark: no text goes through Python.

    Spark takes it for non-deterministic, so select it as a column before joining on it or aggregating it.
    """
    # Spark may call ICU for null texts too, and ICU fails on null.
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(col, F.lit("")), F.lit(False))
    return F.when(col.isNotNull(), composed)


def collapse_space(col: Column) -> Column:
    """Outer white space removed, inner runs of white space made one space."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def clean_spelling(col: Column) -> Column:
    """NFC, trimmed and space-collapsed; empty gives null. Case is kept."""
    cleaned = collapse_space(nfc(col))
    return F.when(cleaned != "", cleaned)


def city_key(col: Column) -> Column:
    """Grouping key of a city: NFC, trimmed, space-collapsed, lower-cased; null when empty."""
    return F.lower(clean_spelling(col))


def normalize_email(col: Column) -> Column:
    """Outer white space (spaces, tabs, newlines) removed and lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def email_is_valid(normalised: Column) -> Column:
    """Exactly one '@' with characters on both sides and no white space."""
    return normalised.rlike(r"(?U)^[^@\s]+@[^@\s]+\z")
