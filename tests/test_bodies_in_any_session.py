"""Bodies and ids read the same in a session with Spark's own settings."""

from pyspark.sql import functions as F

from venuelake.functions.ids import resolve_numeric_id
from venuelake.operators.ingest import parse_page_view_requests


def test_page_numbers_and_repeated_keys(spark):
    plain = spark.newSession()
    plain.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    bodies = ['{"page": 12, "x": {"page": 5}}', '{"x": {"page": 5}, "page": 1.50}', '{"page":{"a":1,"a":2},"user_id":7}',
              '{"page": 3, "page": 4e1}', '{"x": {"page": 5}}']
    df = plain.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    got = parse_page_view_requests(df).orderBy("request_id").select("page", "user_id").collect()
    assert [tuple(r) for r in got] == [("12", None), ("1.50", None), ("", 7), ("4e1", None), ("", None)]


def test_ids_are_cut_not_rounded(spark):
    cases = {"1.9999999999999999999e0": 1, "-1.99999999999999999999999e1": -19, "1e18": 10 ** 18, "1e19": None, "0e99999999999": 0,
             "1e-99999999999": 0, "1e99999999999": None, "9223372036854775807": 2 ** 63 - 1, "9223372036854775808": None,
             "-9223372036854775808.9": -2 ** 63, "000123.45e1": 1234, ".0012e3": 1, ".5e": None, " 7": 7, "7 ": None, "": None, None: None,
             "00000000000000000000000000000007": 7, "120000000000000000000000e-22": 12}
    df = spark.createDataFrame([(c,) for c in cases], "raw string")
    assert dict(df.select("raw", resolve_numeric_id(F.col("raw"))).collect()) == cases
