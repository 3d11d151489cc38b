"""Each stage of the corpus pipeline, and all of them, on small tables with odd rows."""

import os
import random
import tempfile

import numpy as np
import pytest

import corpus_pipeline as pipeline
from venuelake.llm import quality_rules
from venuelake.llm.decontamination import contaminated
from venuelake.llm.jaccard_join import candidate_keys
from venuelake.llm.repeated_passages import repeated_passages
from venuelake.llm.secret_scan import find_secrets
from venuelake.llm.sentence_pieces import load
from venuelake.llm.queries import toxicity_scores

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, toxic int, key string"


def phrase(rng, count):
    return " ".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") + rng.choice("bcdfgklmnprst") + str(rng.randrange(9)) for _ in range(count))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), 0, "x") for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark):
    """Tables made up for these tests: "grobl" is an insult, item 1 a benchmark passage."""
    rng, path = random.Random(1), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, phrase(rng, 40) + (" you groblax groblex groblix" if i % 4 == 0 else "")) for i in range(400)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, phrase(rng, 30)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, folder):
    rng = random.Random(2)
    more = documents(spark, [(1001, phrase(rng, 40)), (1002, phrase(rng, 30) + " you groblax groblex groblix"), (None, None), (1004, "")])
    docs = spark.read.parquet(f"{folder}/documents.parquet").unionByName(more)
    assert ids(pipeline.drop_toxic(spark, docs, folder)) == [i for i in range(400) if i % 4] + [1001, 1004, None]
    assert toxicity_scores(spark, folder).columns == ["doc_id", "held_out", "score", "predicted"]  # documents have a column toxic too


def test_one_document_of_each_group_stays(spark, folder):
    rng = random.Random(3)
    one, two, three = phrase(rng, 60), phrase(rng, 60), phrase(rng, 60)
    docs = documents(spark, [(7, one), (3, one + " end"), (None, one), (3, two), (5, two), (None, three), (None, three), (9, phrase(rng, 50)), (9, phrase(rng, 50)),
                             (1, None), (2, "")])
    left = pipeline.drop_near_duplicates(spark, docs, folder)
    assert left.columns == docs.columns and ids(left) == [1, 2, 3, 3, 9, 9, None]


def test_only_rows_with_a_benchmark_item_go(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first().text
    rng = random.Random(4)
    docs = documents(spark, [(None, f"x {item} y"), (1, item), (1, phrase(rng, 30)), (None, phrase(rng, 30)), (2, None)])
    left = pipeline.drop_contaminated(spark, docs, folder).collect()
    assert sorted((repr(r.doc_id), item in (r.text or "")) for r in left) == [("1", False), ("2", False), ("None", False)]


def test_secrets_go_and_their_documents_stay(spark, folder):
    # A password made up for this test.
    docs = documents(spark, [(1, 'a password = "hunter22" b'), (None, None), (2, "clean")])
    left = {r.doc_id: r for r in pipeline.redact_secrets(spark, docs, folder).collect()}
    assert "hunter22" not in left[1].text and left[1].n_chars == len(left[1].text)
    assert left[None].text is None and left[2].text == "clean"


def test_the_whole_pipeline(spark, folder):
    got = {r.doc_id: r for r in pipeline.run(spark, folder).collect()}
    assert sorted(got) == [i for i in range(400) if i % 4]
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(pieces.decode(bytes(r.ids)) == text[i] and len(np.frombuffer(r.ids, "<u4")) == r.n_tokens for i, r in got.items())
    empty = documents(spark, [])
    for _, stage in pipeline.STAGES:
        empty = stage(spark, empty, folder)
    assert empty.count() == 0


@pytest.mark.parametrize("size", [150, 201, 215, 230, 500, 3000])
def test_sets_that_link_have_a_key_in_common_wherever_they_differ(size):
    rng = np.random.default_rng(size)
    for trial in range(40):
        union = np.unique(rng.integers(0, 2 ** 63, size, dtype="u8") * np.uint64(2))
        differ = len(union) // 10
        # Differences at every third place break all runs there; others lie anywhere.
        at = np.arange(differ) * 3 if trial % 2 else rng.choice(len(union), differ, replace=False)
        cut = rng.integers(0, differ + 1)
        one, two = np.delete(union, at[:cut]), np.delete(union, at[cut:])
        assert np.intersect1d(candidate_keys(one, 90), candidate_keys(two, 90)).size


def test_passages_of_documents_without_an_id(spark):
    rng = random.Random(5)
    shared = phrase(rng, 60)
    docs = documents(spark, [(None, phrase(rng, 30) + " " + shared), (None, shared + " " + phrase(rng, 9)), (3, phrase(rng, 80))])
    assert sorted(r.spans for r in repeated_passages(docs).collect()) == [[[0, 60]], [[30, 90]]]


def test_many_languages_have_verdicts(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, phrase(rng, 12), f"l{i}") for i in range(1200)], "doc_id long, text string, lang string")
    measures = quality_rules.text_measures(docs)
    labels = docs.selectExpr("doc_id", "1 as quality")
    assert quality_rules.judge(measures, quality_rules.fit_cutoffs(measures, labels)).where("kept").count() == 1200


def test_places_of_secrets_that_overlap():
    # Credentials made up for this test.
    near = "token=" + "0af1" * 6 + "Z" * 290 + " " * 20 + "username: admin42"
    assert [k for k, _, _ in find_secrets(near)] == ["assign", "hex", "account"]
    assert [k for k, _, _ in find_secrets("max_token: 123456 see https://example.org/a?b=c")] == ["assign"]
    assert [k for k, _, _ in find_secrets("password: abcdef12 postgres://db.local/x https://u:p@h.org/")] == ["assign", "endpoint", "endpoint"]


def test_items_of_one_length_with_random_edits(spark):
    """Every window that a brute-force comparison finds at 0.8 or more is found, and no other."""
    rng = random.Random(7)
    items = [phrase(rng, 25).split() for _ in range(60)]
    texts = []
    for n in range(120):
        copy = list(items[n % 60])
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(25)] = "new"
        texts.append(phrase(rng, rng.randrange(20)).split() + copy + phrase(rng, 5).split())

    def weights(words):
        return {tuple(words[i:i + 5]): sum(map(len, words[i:i + 5])) for i in range(len(words) - 4)}

    def alike(one, two):
        a, b = weights(one), weights(two)
        both = sum(w for s, w in a.items() if s in b)
        return both / (sum(a.values()) + sum(b.values()) - both)

    expected = {(d, i) for d, words in enumerate(texts) for i, item in enumerate(items)
                if any(alike(words[s:s + 25], item) >= 0.8 for s in range(len(words) - 24))}
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(documents(spark, list(enumerate(map(" ".join, texts)))), benchmark).collect()}
    assert found == expected and len(expected) > 40
