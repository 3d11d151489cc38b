"""Id rules: numeric path segments and the venue a page belongs to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric string: optional leading white space, optional sign, digits with
# an optional fraction or a fraction alone, then an optional exponent.
NUMERIC_PATTERN = r"^[ \t\n\r\x0B\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PARTS = r"^[ \t\n\r\x0B\f]*([+-]?)([0-9]*)\.?([0-9]*)[eE]?([+-]?[0-9]*)"
_BIGINT_DIGITS = 19

# A page credits a venue only when it is exactly '/venues/' and digits.
VENUE_PAGE_PATTERN = r"^/venues/([0-9]+)\z"


def resolve_numeric_id(raw: Column) -> Column:
    """The BIGINT a raw id string resolves to, truncated toward zero, or null.

    '7', '007' and '+7' give 7, '1.9' gives 1, '-1.9' gives -1, '.5' gives 0
    and '1e2' gives 100.  Non-numeric strings and values outside BIGINT give
    null.
    """
    sign, whole, fraction, exponent = (F.regexp_extract(raw, _PARTS, i) for i in range(1, 5))
    # The digits before the decimal point, moved by the exponent, without leading zeros.
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    far = F.when(exponent.startswith("-"), F.lit(-(10 ** 12))).otherwise(F.lit(10 ** 12))
    shift = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(exponent.try_cast("int"), far))
    point = F.length(digits) - F.length(fraction) + shift
    kept = F.rpad(F.substring(digits, F.lit(1), point.cast("int")), point.cast("int"), "0")
    value = (F.when((digits == "") | (point <= 0), F.lit(0).cast("bigint"))
             .when(point <= _BIGINT_DIGITS, F.concat(sign, kept).try_cast("bigint")))
    return F.when(raw.rlike(NUMERIC_PATTERN), value)


def venue_page_id(page: Column) -> Column:
    """Venue id credited by a page under the exact '/venues/<digits>' rule, else null."""
    return F.regexp_extract(page, VENUE_PAGE_PATTERN, 1).try_cast("bigint")
