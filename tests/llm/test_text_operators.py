"""Corpus operators against brute force, exact round trips and held-out labels."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from venuelake.llm import quality_rules, toxicity
from venuelake.llm.decontamination import contaminated
from venuelake.llm.jaccard_join import jaccard_components
from venuelake.llm.repeated_passages import repeated_passages
from venuelake.llm.secret_scan import find_secrets, redact
from venuelake.llm.sentence_pieces import load
from venuelake.llm.sharding import assign_shards
from venuelake.llm.token_counts import length_histogram, truncated_total
from venuelake.llm.training_order import permute, training_sequences
from venuelake.llm.word_hashes import shingles, word_hashes

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "\n\t", "one", "one two"]


def documents(spark, texts):
    """Documents with ids in order and columns whose names the operators use inside."""
    rows = [(i, t, "en", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, slot int, key string")


def words_of(text):
    return [w for w in re.split(r"[ \t-\r]+", (text or "").lower()) if w]


def phrase(rng, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return [rng.choice(alphabet) + rng.choice(alphabet) + str(rng.randrange(9)) for _ in range(count)]


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, own, rng = SentencePieceProcessor(model_file=path), load(path), random.Random(1)
    texts = ["", "  a  b ", "▁x ▁", "é🙂\x00b", "<s>", " " * 90, "the" * 400, "漢字かな"]
    texts += ["".join(rng.choice("theino ▁\n1é🙂漢") for _ in range(rng.randrange(50))) for _ in range(1500)]
    expected = library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
    ids = own.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == expected
    assert [own.decode(x) for x in ids] == library.decode(expected)


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, length, percent):
    rng, texts = random.Random(2), [*ODD, "one two", "A b C d", "a B c D"]
    for size in (3, 12, 40, 120):
        for _ in range(6):
            base = phrase(rng, size)
            for _ in range(5):
                copy = list(base)
                for _ in range(rng.randrange(4)):
                    copy[rng.randrange(size)] = "new"
                texts.append(" ".join(copy))
    for size in (8, 9, 11, 12):
        base = phrase(rng, size)
        texts += [" ".join(base), " ".join(base[1:]), " ".join(base[:-1])]
    sets = [{tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set() for w in map(words_of, texts)]
    label = list(range(len(texts)))
    for _ in range(6):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(documents(spark, texts), length, percent).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_pipeline_drops_copies_with_scattered_changes(spark):
    rng = random.Random(11)
    text = phrase(rng, 1000)
    copy = ["new" if i % 50 == 25 else w for i, w in enumerate(text)]
    docs = documents(spark, [" ".join(text), " ".join(copy), " ".join(phrase(rng, 1000))])
    assert {r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_benchmark_items_are_found_in_documents(spark):
    rng = random.Random(3)
    items = [phrase(rng, n) for n in (5, 20, 40)]
    changed = [*items[2][:38], "zz", "zz"]
    texts = [*ODD, " ".join(phrase(rng, 30) + items[1] + phrase(rng, 9)), ", ".join(changed).upper(),
             " ".join(items[0]), " ".join(items[2][:20]), " ".join(phrase(rng, 60))]
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (9, None), (10, "two words")], "item_id long, text string")
    found = contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(6, 1), (7, 2), (8, 0)}


def test_shared_passages_are_found(spark):
    rng = random.Random(4)
    shared, copied = phrase(rng, 60), phrase(rng, 80)
    texts = [*ODD, " ".join(phrase(rng, 30) + shared + phrase(rng, 10)), " ".join(shared + phrase(rng, 100)),
             " ".join(copied), " ".join(copied), " ".join(shared[:40] + phrase(rng, 50)), " ".join(phrase(rng, 200))]
    got = {r.doc_id: r.spans for r in repeated_passages(documents(spark, texts)).collect()}
    assert got == {6: [[30, 90]], 7: [[0, 60]], 8: [[0, 80]], 9: [[0, 80]]}


def test_passages_between_recurring_phrases_are_found(spark):
    rng = random.Random(9)
    # The phrase with the smallest hash is the minimiser wherever it stands.
    often = min((phrase(rng, 8) for _ in range(5000)), key=lambda p: shingles(next(word_hashes([" ".join(p)])), 8)[0])
    log = [w for _ in range(30) for w in often + phrase(rng, 32)]
    texts = [" ".join(log), *(" ".join(phrase(rng, 70) + log[i:i + 60] + phrase(rng, 70)) for i in (243, 803))]
    got = {r.doc_id: r.spans for r in repeated_passages(documents(spark, texts)).collect()}
    assert got == {0: [[243, 303], [803, 863]], 1: [[70, 130]], 2: [[70, 130]]}


def test_every_occurrence_of_a_shared_passage_is_found(spark):
    rng = random.Random(10)
    footer = phrase(rng, 60)
    page = [w for _ in range(12) for w in phrase(rng, 40) + footer]
    texts = [" ".join(page + phrase(rng, 40)), " ".join(phrase(rng, 40) + footer + phrase(rng, 40))]
    expected = {0: [[i + 40, i + 100] for i in range(0, 1200, 100)], 1: [[40, 100]]}
    for parts in (1, 40):  # with many, the suffixes of the page lie in several tasks
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            got = {r.doc_id: r.spans for r in repeated_passages(documents(spark, texts)).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", 4)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        assert got == expected


def test_secrets(spark):
    # Credentials made up for this test.
    access, opaque = "AKIA" + "Z9" * 8, "Ab3" * 12
    text = f"é password = \"hunter22\" x {access} token=abc " + "0af1" * 6
    assert find_secrets(text) == [("assign", 2, 22), ("access", 26, 46), ("hex", 57, 81)]
    assert find_secrets(f"see {opaque} here") == []
    linked = find_secrets(f"username: admin42 {opaque}" + " " * 900 + "https://example.org/a")
    assert [kind for kind, _, _ in linked] == ["account", "opaque"]
    df = documents(spark, [text, *ODD]).select("doc_id", redact(F.col("text")).alias("t")).orderBy("doc_id")
    clean = [r.t for r in df.collect()]
    assert "hunter22" not in clean[0] and access not in clean[0] and clean[1:] == ODD


def test_toxicity_on_held_out_labels(spark):
    rng = random.Random(5)
    # Texts and the insult stem "grobl" are made up for this test.
    rows = [(i, " ".join(phrase(rng, 60) + [f"grobl{c}" for c in rng.sample("abcdefgh", 3 * (i % 4 == 0))]), int(i % 4 == 0))
            for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = toxicity.sample_labels(df.where("doc_id < 600").select("doc_id", "toxic"))
    model = toxicity.fit(df.drop("toxic").join(labels, "doc_id"))
    assert all((model.score(t) >= 0.5) == bool(y) for _, t, y in rows[600:])
    assert all(0 <= model.score(t) < 0.5 for t in ODD)
    assert model.evidence("you groblax") > model.evidence("groblax") > model.evidence("not groblax") > 0
    assert toxicity.fit(df.limit(0)).score("you idiot") > 0.5


def test_shards_are_gapless_and_only_grow_into_the_new_one(spark):
    df = spark.range(5000).withColumn("doc_id", F.when(F.col("id") % 50 > 0, F.col("id"))).drop("id")
    rows = assign_shards(df, block_rows=40).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert len(rows) == 5000 and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 120 < sum(r.grown_shard == 24 for r in rows) < 420
    assert assign_shards(df.limit(0)).count() == 0


def test_length_histogram(spark):
    rng = random.Random(6)
    lengths = [rng.choice([0, 3, rng.randrange(5000)]) for _ in range(400)]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens int")).cache()
    for r in histogram.collect():
        assert r.documents == lengths.count(r.n_tokens) and r.longer == sum(n > r.n_tokens for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
    assert truncated_total(histogram, 1000).first()[:] == (
        sum(min(n, 1000) for n in lengths), sum(n > 1000 for n in lengths))


@pytest.mark.parametrize("total", [1, 2, 3, 1000, 4097])
def test_permutation_hits_every_place_once(total):
    places = permute(np.arange(total), total, seed=3)
    assert sorted(places.tolist()) == list(range(total))


def test_training_sequences_hold_every_id(spark):
    import venuelake.llm.byte_tokens as byte_tokens
    path, rng = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), random.Random(7)
    texts = [*ODD, *(" ".join(phrase(rng, rng.randrange(200))) for _ in range(50))]
    rows = training_sequences(spark, documents(spark, texts), path, length=64, per_shard=10).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows))) and {len(r.tokens) for r in rows} == {128}
    assert all((r.shard, r.row) == divmod(r.slot, 10) for r in rows)
    encode = byte_tokens.load(path)
    ids = sorted(i for r in rows for i in np.frombuffer(r.tokens, "<u2").tolist() if i < encode.n_vocab)
    assert ids == sorted(i for t in texts for i in encode.encode_ordinary(t or ""))
    assert {d for r in rows for d in r.doc_ids} == set(range(len(texts)))


def test_quality_measures_and_risk(spark):
    texts = [*ODD, "a b\na b\n\n\na b", "x y z v w x y z v w q # $é", "n " * 30]
    rows = quality_rules.text_measures(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r[2:] for r in rows] == [(0, 0, 0, 0, 0)] * 4 + [(1, 3, 0, 0, 0), (2, 6, 0, 0, 0), (
        6, 6, 0, 2, 0), (13, 14, 2, 0, 10), (30, 30, 0, 0, 30)]
    allowed = spark.range(1).select(quality_rules.allowed_rejections(F.lit(1000), 0.05, 0.05),
                                    quality_rules.allowed_rejections(F.lit(20), 0.05, 0.05)).first()
    # Exact binomial tails: P(X <= 38) = 0.042, P(X <= 39) = 0.059; 0.95 ** 20 = 0.36.
    assert allowed[:] == (38, -1)
    good = " ".join(phrase(random.Random(8), 40))
    docs = documents(spark, [good] * 2000 + [good + " #" * 30] * 10)
    measures = quality_rules.text_measures(docs)
    labels = docs.select("doc_id", (F.col("doc_id") < 2000).cast("int").alias("quality"))
    kept = quality_rules.judge(measures, quality_rules.fit_cutoffs(measures, labels)).where("kept").count()
    assert kept == 2000
