"""The toxicity grammar by hand, shards that can be read on from any slot, and very long words."""

import base64
import os
import random

import numpy as np
import pytest

from venuelake.llm import toxicity
from venuelake.llm.sentence_pieces import load
from venuelake.llm.training_order import read_shards, training_sequences, write_shards

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("text, expected", [  # made up for the test
    (None, 0), ("", 0), ("you are kind", 0),
    ("an idiot", 1.0), ("you idiot", 1.5), ("you are not an idiot", 0.75), ("not never an idiot", 1.0),
    ("kill the process. rain may hurt", 0), ("i will kill you", 1.5), ("you i will kill", 1.5),
    ("i will not kill you", 0.75), ("he wrote you idiot", 0.9), ("you idiot. an idiot", 2.5),
])
def test_clauses(text, expected):
    model = toxicity.ToxicityModel(dict.fromkeys(toxicity.INSULTS + toxicity.THREATS, 1.0))
    assert model.evidence(text) == pytest.approx(expected)


def test_long_texts_need_more_than_a_chance_hit():
    model = toxicity.ToxicityModel({"idiot": 1.0})
    assert model.evidence("you idiot. " + "rain falls. " * 1000) < 0.5
    assert model.evidence("you idiot. rain falls. " * 500) > 100


def test_composition_runs_both_machines():
    """The composed transducer gives what its parts give one after the other."""
    rng = random.Random(3)
    parts = (toxicity.INSULT, toxicity.THREAT, toxicity.NEGATION, toxicity.REPORT)
    for _ in range(300):
        kinds = [rng.choice(toxicity.CLASSES) for _ in range(12)]
        states, state = ["plain"] * len(parts), "plain"
        for kind in kinds:
            passed, product = kind, 1.0
            for i, arcs in enumerate(parts):
                found = arcs.get((states[i], passed)) or arcs.get((states[i], "*"), (states[i], passed, 1.0))
                states[i], passed, factor = found
                product *= factor
            state, out, factor = toxicity.GRAMMAR[state, kind]
            assert (out, factor) == (passed, pytest.approx(product))


def test_long_words_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    model, library, rng = load(path), SentencePieceProcessor(model_file=path), random.Random(1)
    texts = [base64.b64encode(rng.randbytes(30_000)).decode(), "a" * 5000, "ab" * 3000, "the" * 900 + "é日" * 300,
             "x y " + "=-" * 2500 + " end", "z" * 999 + " " + "q" * 1000 + "  " + "q" * 1001]
    for text, ids in zip(texts, model.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == [library.bos_id(), *library.encode(text), library.eos_id()]


def test_reading_on_from_a_slot(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 40)) for i in range(400)], "doc_id long, text string")
    sequences = training_sequences(spark, docs.repartition(3), f"{TOKENIZERS}/byte_bpe_50k.tiktoken", length=16,
                                   per_shard=50)
    path = str(tmp_path / "shards")
    write_shards(sequences, path)
    total = sequences.count()
    for slot in (0, 49, 50, 173, total - 1, total):
        got = [r.slot for r in read_shards(spark, path, slot, per_shard=50).select("slot").collect()]
        assert sorted(got) == list(range(slot, total))
    for shard in range(-(-total // 50)):
        files = spark.read.parquet(f"{path}/shard={shard}")
        assert len(files.inputFiles()) == 1
        assert [r.row for r in files.select("row").collect()] == list(range(min(50, total - shard * 50)))
