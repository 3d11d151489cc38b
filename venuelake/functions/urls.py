"""Query-string parameters of viewed pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_part(page: Column) -> Column:
    """Text after the first '?', or null when the page has none."""
    pos = F.instr(page, "?")
    return F.when(pos > 0, page.substr(pos + 1, F.lit(1 << 30)))


def query_params(query: Column, form: bool = True) -> Column:
    """ARRAY<STRUCT<k, v>> of the '&'-separated pairs.

    As a submitted ``form`` keys and values are percent-decoded and '+' is a space.
    Otherwise only values are decoded, a '+' stays, and so does a value with a
    malformed escape.
    """
    def decoded(raw: Column) -> Column:
        if form:
            return F.try_url_decode(raw)
        return F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)

    def pair(p: Column) -> Column:
        key, equals = F.substring_index(p, "=", 1), F.instr(p, "=")
        value = F.when(equals > 0, p.substr(equals + 1, F.lit(1 << 30))).otherwise(F.lit(""))
        return F.struct((decoded(key) if form else key).alias("k"), decoded(value).alias("v"))

    return F.transform(F.split(query, "&"), pair)


def first_param(params: Column, key: str) -> Column:
    """The first value of ``key`` among the pairs, or null when absent."""
    matches = F.filter(params, lambda kv: kv["k"] == F.lit(key))
    return F.try_element_at(matches, F.lit(1))["v"]
