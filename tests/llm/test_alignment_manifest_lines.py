"""Token alignment, the manifest and line removal against plain Python versions."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from venuelake.llm import manifest, token_alignment
from venuelake.llm.line_dedup import drop_repeated_lines

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = (os.path.join(TOKENIZERS, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Texts made up to be awkward for tokenizers.
TEXTS = [None, "", " ", "a ", "  a  b ", "a\n b", "a \nb \n\n  c", "it's <0x41> <s> <|endoftext|>", "x▁y", "é🙂\x00b 漢字かな",
         "the" * 400, "  x  y\x1c z", "1234567 = foo(bar);\t\t\n\n\n"]


def documents(spark, texts, first=0):
    """Documents with columns whose names the operators use inside."""
    rows = [(first + i, t, "en", i, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row int, tree string, h string, size int")


def byte_letters():
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


def linked_groups(tokens, text):
    """Groups of ids of both tokenizers, by walking along the bytes of a text."""
    (a, a_bytes), (b, b_bytes) = tokens
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    groups, i, j, x, y = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if x <= y and i < len(a):
            groups[-1][0].append(a[i])
            x, i = x + len(a_bytes[i]), i + 1
        else:
            groups[-1][1].append(b[j])
            y, j = y + len(b_bytes[j]), j + 1
        if x == y:
            groups.append(([], []))
    return groups[:-1]


@pytest.mark.parametrize("common", [400_000, 0, 40])  # few common pairs send the others through the join
def test_alignment_equals_walking_along_the_bytes(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice(["th", "e", " ", "ing", "\n", "é", "漢", "12", " the", ".", "  "])
                             for _ in range(rng.randrange(60))) for _ in range(120)]
    texts += texts[-3:]
    one, two = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    spelt = {c: bytes([b]) for b, c in enumerate(byte_letters())}
    groups = []
    for text in texts:
        a, b = one.encode(" " + (text or ""), add_special_tokens=False).ids, two.encode(text or "")
        a_bytes = [b"".join(spelt[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(two.id_to_piece(i)[1:-1], 16)]) if two.is_byte(i)
                   else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups.append(linked_groups(((a, a_bytes), (b, b_bytes)), text))
    links = [[(p, q) for a, b in g for p in a for q in b] for g in groups]
    docs = Counter(pair for found in links for pair in set(found))
    best = {p: max(n for (a, _), n in docs.items() if a == p) for p, _ in docs}
    got = {r.doc_id: r[1:] for r in token_alignment.align_tokens(documents(spark, texts), BYTES, PIECES).collect()}
    assert got == {i: (
        sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(found), sum(docs[x] == best[x[0]] for x in found),
        sum(docs[x] for x in found), ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g))
        for i, (g, found) in enumerate(zip(groups, links))}
    assert got[0] == got[1] == got[8] == (0, 0, 0, 0, 0, 0, "")


def test_alignment_of_an_empty_table(spark):
    assert token_alignment.align_tokens(documents(spark, ["x"]).limit(0), BYTES, PIECES).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs(leaves):
    """Siblings of each leaf, level by level, and the root."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, at in zip(paths, places):
            start = at // 3 * 3
            path.append(("".join(level[start:at]), "".join(level[at + 1:start + 3])))
        places = [at // 3 for at in places]
        level = [sha(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return paths, level[0]


@pytest.mark.parametrize("levels", [1, 2, 5])  # small blocks need several passes
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    rng = random.Random(2)
    sizes = {None: 5, "": 1, "a": 90, "é": 28, "z": 27, "aa": 1, "=": 9}
    rows = [(i, s, rng.choice([None, "x", "yé"])) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, "a", "null id"), (7, "a", "same id"), (7, "a", "same id")]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, source string, digest string").withColumn("data", F.lit(1))
    leaf = manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("digest"))
    got = manifest.with_proofs(df.withColumn("leaf", leaf), "source", "doc_id", "leaf").withColumn(
        "folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()

    def plain(row):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: proofs([leaf for _, leaf in sorted((-1 if r[0] is None else r[0], plain(r)) for r in trees[s])]) for s in names}
    above, root = proofs([built[s][1] for s in names])
    assert len(got) == len(rows) and {r.root for r in got} == {r.folded for r in got} == {root}
    for source, upper in zip(names, above):
        mine = [r for r in got if r.source == source]
        assert {r.subroot for r in mine} == {built[source][1]}
        assert sorted([tuple(s) for s in r.path] for r in mine) == sorted(path + upper for path in built[source][0])
        assert sorted(r.leaf for r in mine) == sorted(map(plain, trees[source]))


def test_manifest_of_small_tables(spark):
    one = spark.createDataFrame([(1, "a", "leaf")], "doc_id long, source string, leaf string")
    assert manifest.with_proofs(one, "source", "doc_id", "leaf").first()[3:] == ([], "leaf", "leaf")
    assert manifest.with_proofs(one.limit(0), "source", "doc_id", "leaf").count() == 0


def test_repeated_lines_stay_in_the_last_document_only(spark):
    rng = random.Random(3)
    common = [" ".join(rng.choice(["Menü", "HOME", "über uns", "contact"]) for _ in range(12)) for _ in range(12)]
    short = "x" * 39
    texts = [None, "", "\n", short] + ["\n".join(
        rng.choice([c, c.upper() if c.isascii() else c, f" \t{c}\r", short, "", f"line {rng.random()} " * 3])
        for c in rng.choices(common, k=rng.randrange(1, 9))) for _ in range(60)]
    ids = [*range(len(texts) - 2), None, None]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(lower)

    holders = defaultdict(list)
    for i, text in zip(ids, texts):
        for k in {key(x) for x in (text or "").split("\n")}:
            if len(k) >= 40:
                holders[k].append(-1 if i is None else i)
    last = {k: max(found) for k, found in holders.items() if len(found) >= 5}
    expected = []
    for i, text in zip(ids, texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if last.get(key(x), i) == i]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    df = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") < len(texts) - 2, F.col("doc_id")))
    got = [tuple(r) for r in drop_repeated_lines(df).collect()]
    assert len(last) > 5 and sorted(got, key=repr) == sorted(expected, key=repr)
    assert drop_repeated_lines(df.limit(0)).count() == 0
