"""Shared helpers checked against plain Python."""

import random
import unicodedata

from pyspark.sql import functions as F

from venuelake.functions.percentiles import nearest_rank_summary
from venuelake.functions.text import nfc


def test_nearest_rank_percentiles(spark):
    rng = random.Random(9)
    rows = [(g, rng.randint(0, 30)) for g in ("a", "b", "c") for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r for r in nearest_rank_summary(df, ["g"], "v", {"p50": 50, "p90": 90}).collect()}
    for g in ("a", "b", "c"):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        for name, p in (("p50", 50), ("p90", 90)):
            want = next(d for d in values if sum(x <= d for x in values) * 100 >= p * n)
            assert got[g][name] == want
        assert got[g].n == n and got[g].max == values[-1] and got[g].min == values[0]


def _resolve(raw):
    """The numeric-id rule in plain Python: optional leading white space and sign,
    digits with an optional fraction or a fraction alone, optional exponent; the
    value truncated toward zero, and only inside BIGINT."""
    import re
    from decimal import Decimal, InvalidOperation
    if raw is None or not re.fullmatch(r"[ \t\n\r\x0b\x0c]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", raw):
        return None
    try:
        value = int(Decimal(raw.lstrip(" \t\n\r\x0b\x0c")))
    except (InvalidOperation, ValueError, OverflowError):
        return None
    return value if -2**63 <= value < 2**63 else None


def test_numeric_ids_against_plain_python(spark):
    from venuelake.functions.ids import resolve_numeric_id
    rng = random.Random(11)
    alphabet = "0123456789" * 3 + "+-.eE xa"
    raws = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = [r[0] for r in df.select(resolve_numeric_id(F.col("raw"))).collect()]
    assert got == [_resolve(r) for r in raws]


def test_nfc_equals_the_unicode_tables_of_python(spark):
    letters = [c for c in map(chr, range(0x30000)) if unicodedata.category(c) not in ("Cn", "Cs")]
    texts = [None, "", "plain text"]
    for c in letters:
        apart = unicodedata.normalize("NFD", c)
        if apart != c or unicodedata.combining(c):
            texts += [c, apart, apart + "\u0327\u0301" + c]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", nfc(F.col("text")).alias("text"))
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
    expected = {i: t and unicodedata.normalize("NFC", t) for i, t in enumerate(texts)}
    assert {r.id: r.text for r in df.collect()} == expected
