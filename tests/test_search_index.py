"""Catalogue search against a scan of all venues in plain Python."""

import math
import re
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from tests.tables import make
from venuelake.operators.search import searches as made_searches
from venuelake.operators.search_index import search_results, venue_search_index, words_of

VENUES = [
    {"venue_id": 1, "name": "Caffè Roma", "city": " MILANO ", "category": "loft", "amenities": ["wifi", None, "sala_feste"]},
    {"venue_id": 2, "name": "CAFFÈ ROMA 2", "city": "Milano", "description": "roma roma, vista; città 50m²"},
    {"venue_id": 3, "name": "Villa Ω", "city": None, "amenities": [], "description": "a quiet villa by the lake"},
    {"venue_id": 4, "name": "!!", "city": "  "},
] + [{"venue_id": i, "name": "Common villa", "city": "Como"} for i in range(10, 45)]


def words(text):
    cut = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in unicodedata.normalize("NFC", text.lower()))
    return cut.split()


def weights():
    texts = {v["venue_id"]: words(" ".join(x for x in [v.get("name"), v.get("city"), v.get("category"), *(v.get("amenities") or []),
                                                      v.get("description")] if x is not None)) for v in VENUES}
    mean = sum(map(len, texts.values())) / len(texts)
    holders = Counter(w for t in texts.values() for w in set(t))
    return {(w, i): (f, math.log(1 + (len(texts) - holders[w] + 0.5) / (holders[w] + 0.5)) * f * 2.2 / (
        f + 1.2 * (0.25 + 0.75 * len(t) / mean))) for i, t in texts.items() for w, f in Counter(t).items()}


def test_index_equals_a_count_of_all_texts(spark):
    got = {(r.word, r.venue_id): (r.occurrences, round(r.weight, 9)) for r in venue_search_index(make(spark, "venues", VENUES)).collect()}
    assert got == {k: (f, round(w, 9)) for k, (f, w) in weights().items()}
    assert got["caffè", 1][0] == got["caffè", 2][0] == 1 and ("sala", 1) in got
    assert venue_search_index(make(spark, "venues", [])).count() == 0


def test_results_equal_a_scan_of_all_venues(spark):
    searches = [("caffè roma", None), ("caffè roma", "milano"), ("villa villa", None), ("villa", "como"), ("villa", "milano"),
                ("unknown", None), ("-", "como"), ("common lake", None)]
    venues = make(spark, "venues", VENUES)
    got = search_results(venues, venue_search_index(venues), spark.createDataFrame(searches, "term string, city string"))
    weight, expected = weights(), []
    for term, city in searches:
        found = {}
        for v in VENUES:
            key = re.sub(r"\s+", " ", unicodedata.normalize("NFC", v.get("city") or "")).strip().lower()
            hits = [weight[w, v["venue_id"]][1] for w in set(words(term)) if (w, v["venue_id"]) in weight]
            if hits and city in (None, key):
                found[v["venue_id"]] = round(sum(hits), 6)
        top = sorted(found.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected += [(term, city, n + 1, i, s, len(found)) for n, (i, s) in enumerate(top)] or [(term, city, None, None, None, 0)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_words_of_the_catalogue_are_never_broadcast(spark):
    index = venue_search_index(make(spark, "venues", VENUES))
    assert index.count() == len(weights())
    assert "Broadcast" not in index._jdf.queryExecution().executedPlan().toString()


def test_no_text_goes_through_python(spark):
    venues = make(spark, "venues", VENUES)
    searches = spark.createDataFrame([("caffè roma", "milano")], "term string, city string")
    views = spark.createDataFrame([("/search?q=Caffe%CC%80&city=Forli%CC%80",)], "page string")
    found = search_results(venues, venue_search_index(venues), searches)
    made = made_searches(views)
    words = venues.select(words_of(F.col("name")))
    assert [tuple(r) for r in made.select("term", "city").collect()] == [("caffè", "forlì")]
    for df in (found, made, words):
        assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
