"""Parsing of page-view bodies, the JSON the browser posts.

A body counts only when it is exactly one JSON object, with JSON white space
around it allowed.  Spark's JSON readers stop after the first value and ignore
what follows, so strictness is checked separately: wrapping the body as
``[body]`` only parses when whatever follows the value starts with ``]``, and
wrapping it as ``{"k":body}`` only parses when it starts with ``,`` or ``}``.
Both hold only when nothing follows.  Bodies with no inner braces or brackets
skip those two parses: their only closing brace is their last character.
The fields are read as VARIANT so
their JSON types stay visible (a repeated key keeps its last value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELDS = "page variant, user_id variant, session_id variant, _corrupt string"
# Strict JSON: no single quotes, NaN, leading zeros or raw control characters.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                 "columnNameOfCorruptRecord": "_corrupt"}
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Largest magnitude a DOUBLE may have and still fit BIGINT after the cast.
_BIGINT_DOUBLE_LIMIT = 9.223372036854775e18


# An object with no other braces or brackets anywhere: its only '}' is the
# last character, so once the strict reader accepts it nothing can follow it.
FLAT_OBJECT = r"^[ \t\r\n]*\{[^{}\[\]]*\}[ \t\r\n]*\z"


def body_is_object(body: Column, fields: Column) -> Column:
    """True when ``body`` is exactly one JSON object (white space around it allowed).

    ``fields`` is :func:`body_fields` of the same body; a body the strict
    reader could not parse carries its text in ``_corrupt``.
    """
    as_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), body, F.lit("}")))
    strict = fields["_corrupt"].isNull()
    structural = (F.coalesce(body.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
                  & F.coalesce(as_array == 1, F.lit(False))
                  & as_member.isNotNull())
    # Most bodies are flat objects, settled by one character scan; only the
    # others pay for the two wrapped parses.
    return F.coalesce(strict & F.when(body.rlike(FLAT_OBJECT), F.lit(True)).otherwise(structural),
                      F.lit(False))


def body_fields(body: Column) -> Column:
    """The three fields of a body as VARIANT values, plus ``_corrupt``."""
    return F.from_json(body, _FIELDS, _JSON_OPTIONS)


def _is_number(kind: Column) -> Column:
    return (kind.isin(*_INTEGER_TYPES) | kind.startswith("DECIMAL")
            | kind.isin("DOUBLE", "FLOAT"))


def kind_of(value: Column) -> Column:
    """JSON type name of a VARIANT value ('STRING', 'BIGINT', 'DECIMAL(3,1)', ...)."""
    return F.schema_of_variant(value)


def page_value(value: Column, body: Column, kind: Column | None = None) -> Column:
    """A string as is, a number as its JSON text in ``body``, anything else ''.

    Nested objects may have a page of their own, so the text must have the value that was parsed.
    """
    kind = kind_of(value) if kind is None else kind
    written = F.regexp_extract_all(body, F.lit(r'"page"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)'), 1)
    parsed = F.try_variant_get(value, "$", "double")
    equal = F.filter(written, lambda text: text.try_cast("double") == parsed)
    return (F.when(kind == "STRING", F.variant_get(value, "$", "string"))
            .when(_is_number(kind), F.try_element_at(equal, F.lit(-1)))
            .otherwise(F.lit("")))


def user_id_value(value: Column, kind: Column | None = None) -> Column:
    """A JSON integer, an integral number, or a string of a signed decimal integer.

    Anything else, or a value outside BIGINT, gives null.
    """
    kind = kind_of(value) if kind is None else kind
    as_decimal = F.try_variant_get(value, "$", "decimal(38,18)")
    as_double = F.try_variant_get(value, "$", "double")
    as_string = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
        .when(kind.startswith("DECIMAL") & (as_decimal == F.floor(as_decimal)),
              as_decimal.try_cast("bigint"))
        .when(kind.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double))
              & (F.abs(as_double) < F.lit(_BIGINT_DOUBLE_LIMIT)),
              as_double.try_cast("bigint"))
        .when((kind == "STRING") & as_string.rlike(r"^[+-]?[0-9]+\z"),
              as_string.try_cast("bigint"))
    )


def session_id_value(value: Column, kind: Column | None = None) -> Column:
    """A string as is (empty kept), else null."""
    kind = kind_of(value) if kind is None else kind
    return F.when(kind == "STRING",
                  F.variant_get(value, "$", "string"))


def user_id_sent_as_string(value: Column, kind: Column | None = None) -> Column:
    """True when the user_id field was a JSON string, whatever its content."""
    kind = kind_of(value) if kind is None else kind
    return F.coalesce(kind == "STRING", F.lit(False))
