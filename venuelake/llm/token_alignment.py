"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Tokens that overlap form groups.  Every token points to the farthest-right token that it
overlaps, and doubling these pointers leads each one to the last token of its group.  Neither
tokenizer has a token that reaches over a space after a word, so texts are cut there, and each
distinct piece is encoded and aligned once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.llm.byte_tokens import PATTERN
from venuelake.session import scratch_path

ROWS = 200
CACHE_PIECES = 300_000
CACHE_CHARS = 30_000_000
COMMON_PAIRS = 400_000  # pairs of ids, the most common ones, that every task holds
CUT = re.compile(r"(?<=\S) (?!\Z)")
SPACE = "▁"
PAIRS = "pair long, docs long"
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, "
           "others array<struct<pair:long,times:long>>")


def cut(text: str) -> list[str]:
    """Pieces of a text that can be encoded apart, each without the space before it."""
    pieces = text.split(" ")
    return CUT.split(text) if "" in pieces else pieces


def farthest(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For each token, first those of A, then those of B, the last token of its group.

    Tokens are given by the byte after their last one; both sides cover the same bytes.
    """
    over_a = np.searchsorted(b_end, a_end)  # the token of B over the last byte of each of A
    over_b = np.searchsorted(a_end, b_end)
    own = len(a_end) + np.arange(len(b_end))
    following = np.concatenate([len(a_end) + over_a, np.where(a_end[over_b] > b_end, over_b, own)])
    while True:
        further = following[following]
        if np.array_equal(further, following):
            return following
        following = further


def _gather(starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the entries that each of ``at`` owns, and how many those are."""
    sizes = starts[at + 1] - starts[at]
    first = np.repeat(starts[at] - np.cumsum(sizes) + sizes, sizes)
    return first + np.arange(len(first)), sizes


def _counted(owner: np.ndarray, ids: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = np.unique(owner * limit + ids, return_counts=True)
    return keys // limit, keys % limit, counts


class TokenizerPair:
    """Ids and byte lengths under a byte-level BPE file (A) and a SentencePiece model (B)."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(a_path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Byte-level entries spell the printable bytes as themselves and the others from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        entries = {bytes(map(byte_of.__getitem__, e)): model["vocab"][e] for e in [*byte_of, *map("".join, merges)]}
        ranks = [entries[bytes(map(byte_of.__getitem__, "".join(m)))] for m in merges]
        if ranks != sorted(ranks):
            raise ValueError("ids must follow the order of the merges")
        self.a = Encoding("a", pat_str=PATTERN, mergeable_ranks=entries, special_tokens={})
        self.a_size = len(model["vocab"])
        self.a_length = np.zeros(self.a_size, "i8")
        for entry, i in entries.items():
            self.a_length[i] = len(entry)

        self.b = SentencePieceProcessor(model_file=b_path)
        self.b_size = self.b.get_piece_size()
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.b_size)]
        self.b_length = np.array(list(map(len, self.b_bytes)), "i8")

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and how many each piece has, then the same of B; a piece stands for a space and itself.

        Pieces that B doesn't give back have no ids.  A gives back every text.
        """
        b_lists = self.b.encode(pieces, num_threads=1)
        raw = [b" " + p.encode("utf-8", "surrogatepass") for p in pieces]
        b_ids = list(chain.from_iterable(b_lists))
        spelt = self.b_bytes.__getitem__
        good = np.ones(len(pieces), bool)
        if b"".join(map(spelt, b_ids)) != b"".join(raw):
            for k, ids in enumerate(b_lists):
                if b"".join(map(spelt, ids)) != raw[k]:
                    good[k], b_lists[k] = False, []
            b_ids = list(chain.from_iterable(b_lists))
        # Pieces without white space at their ends encode alike side by side, so they go in one call.
        plain = np.array([p == p.strip() for p in pieces]) & good
        joined = np.array(self.a.encode_ordinary("".join([" " + pieces[k] for k in np.flatnonzero(plain).tolist()])), "i8")
        ends = np.cumsum(np.fromiter(map(len, raw), "i8", len(raw))[plain])
        n_a = np.zeros(len(pieces), "i8")
        n_a[plain] = np.diff(np.searchsorted(np.cumsum(self.a_length[joined]), ends, "right"), prepend=0)
        ids_a, done = [], 0
        stops = np.cumsum(n_a)
        for k in np.flatnonzero(good & ~plain).tolist():
            own = self.a.encode_ordinary(" " + pieces[k])
            ids_a += [joined[done:stops[k]], np.array(own, "i8")]
            done, n_a[k] = stops[k], len(own)
        return np.concatenate([*ids_a, joined[done:]]), n_a, np.array(b_ids, "i8"), np.fromiter(map(len, b_lists), "i8", len(pieces))


@lru_cache(maxsize=2)
def load(a_path: str, b_path: str) -> TokenizerPair:
    return TokenizerPair(a_path, b_path)


class Alignments:
    """Aligned pieces, kept for the texts to come, in flat arrays with one entry for each piece."""

    def __init__(self, tokenizers: TokenizerPair):
        self.tokenizers = tokenizers
        self.names = np.array(list(map(str, range(max(tokenizers.a_size, tokenizers.b_size)))), object)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), "i8")  # tokens of A and of B, groups, links
        self.starts = np.zeros(1, "i8")  # where the pairs of a piece start
        self.pairs, self.times = np.zeros(0, "i8"), np.zeros(0, "i8")

    @property
    def full(self) -> bool:
        return len(self.known) > CACHE_PIECES or self.chars > CACHE_CHARS

    def look_up(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the pieces of all texts, and how many each text has; 0 if it has no tokens."""
        cuts = [cut(t) if t else [] for t in texts]
        new = list(set().union(*cuts) - self.known.keys())
        if new:
            self._align(new)
        at = np.array(list(map(self.known.__getitem__, chain.from_iterable(cuts))), "i8")
        count = np.fromiter(map(len, cuts), "i8", len(cuts))
        owner = np.repeat(np.arange(len(cuts)), count)
        bad = np.zeros(len(cuts), bool)
        bad[owner[self.sizes[at, 0] == 0]] = True
        return at[~bad[owner]], np.where(bad, 0, count)

    def _align(self, pieces: list[str]) -> None:
        tok = self.tokenizers
        a, n_a, b, n_b = tok.encode(pieces)
        a_end, b_end = np.cumsum(tok.a_length[a]), np.cumsum(tok.b_length[b])
        last, group = np.unique(farthest(a_end, b_end), return_inverse=True)
        a_group, b_group = group[:len(a)], group[len(a):]
        piece = np.repeat(np.arange(len(pieces)), n_b)[last - len(a)]  # of each group

        g_a, id_a, times_a = _counted(a_group, a, tok.a_size)
        g_b, id_b, times_b = _counted(b_group, b, tok.b_size)
        partners = np.searchsorted(g_b, np.arange(len(last) + 1))
        right, size = _gather(partners, g_a)
        left = np.repeat(np.arange(len(g_a)), size)
        times = times_a[left] * times_b[right]
        owner = piece[g_a[left]]
        links = np.zeros(len(pieces), "i8")
        np.add.at(links, owner, times)
        n_groups = np.bincount(piece, minlength=len(pieces))
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups, links], 1)])
        ends = self.starts[-1] + np.cumsum(np.bincount(owner, minlength=len(pieces)))
        self.starts = np.concatenate([self.starts, ends])
        self.pairs = np.concatenate([self.pairs, id_a[left] * tok.b_size + id_b[right]])
        self.times = np.concatenate([self.times, times])

        # All ids in the order of their groups, A first, each with the sign that follows it.
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        ends = np.append(side[1:] != side[:-1], True)
        sign = np.where(~ends, ",", np.where(side % 2, ";", "|")).astype(object)
        text = (self.names[np.concatenate([a, b])[order]] + sign).tolist()
        edges = [0, *np.cumsum(n_a + n_b).tolist()]
        self.groups += ["".join(text[i:j]) for i, j in zip(edges, edges[1:])]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.chars += sum(map(len, pieces))


@lru_cache(maxsize=1)
def alignments(a_path: str, b_path: str) -> Alignments:
    """Those of this process, which later tasks use too."""
    return Alignments(load(a_path, b_path))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, as texts may be long."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _pair_counts(a_path: str, b_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = alignments(a_path, b_path)
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            pairs, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
            docs = np.zeros(len(pairs), "i8")
            np.add.at(docs, place, np.concatenate([n for _, n in found]))
            return pairs, docs

        for batch in _parts(batches):
            at, count = aligned.look_up(batch["text"].to_pylist())
            owner, at, _ = _counted(np.repeat(np.arange(len(count)), count), at, len(aligned.known) + 1)
            held, size = _gather(aligned.starts, at)
            # Pairs as small numbers, so that one number stands for a text and a pair.
            pairs, number = np.unique(aligned.pairs[held], return_inverse=True)
            _, number, _ = _counted(np.repeat(owner, size), number, len(pairs) + 1)
            found.append((pairs, np.bincount(number, minlength=len(pairs))))
            if len(found) >= 20:
                found = [merged()]
                if len(found[0][0]) > 1_000_000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found.pop())), ["pair", "docs"])
            if aligned.full:
                aligned.clear()
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, merged())), ["pair", "docs"])
    return count


def _sums(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over stretches of ``count`` entries."""
    total, ends = np.append(0, np.cumsum(values)), np.cumsum(count)
    return total[ends] - total[ends - count]


def _scored(a_path: str, b_path: str, common) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = alignments(a_path, b_path)
        pairs, docs, best = common.value
        for part in _parts(batches):
            at, count = aligned.look_up(part["text"].to_pylist())
            pieces, place = np.unique(at, return_inverse=True)
            held, size = _gather(aligned.starts, pieces)
            pair, times = aligned.pairs[held], aligned.times[held]
            known = np.searchsorted(pairs[:-1], pair)
            is_common = pairs[known] == pair
            n_best, count_sum = (_sums(np.where(is_common, times * x[known], 0), size) for x in (best, docs))
            # The other pairs of each text, to be looked up by a join.
            rare = np.flatnonzero(~is_common)
            other, others = _gather(np.searchsorted(rare, np.append(0, np.cumsum(size))), place)
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(_sums(others, count))), "int32"),
                pa.StructArray.from_arrays([pa.array(pair[rare[other]]), pa.array(times[rare[other]])], ["pair", "times"]))
            sizes = [_sums(aligned.sizes[at, i], count) for i in range(4)]
            edges = [0, *np.cumsum(count).tolist()]
            names = list(map(aligned.groups.__getitem__, at.tolist()))
            groups = ["".join(names[i:j])[:-1] for i, j in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *map(pa.array, [*sizes, _sums(n_best[place], count), _sums(count_sum[place], count)]),
                 pa.array(groups, pa.string()), lists],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "others"])
            if aligned.full:
                aligned.clear()
    return score


def pair_counts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``pair``, ``docs`` and ``best`` for all pairs of linked ids.

    ``pair`` is the id of A times the size of B's vocabulary plus the id of B, ``docs`` the number of
    texts that hold it linked, and ``best`` is 1 if no other pair of the same id of A has more.
    """
    b_size = load(a_path, b_path).b_size
    counts = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_pair_counts(a_path, b_path), PAIRS)
              .groupBy("pair").agg(F.sum("docs").alias("docs")))
    same = Window.partitionBy(F.floor(F.col("pair") / b_size))
    return counts.withColumn("best", (F.col("docs") == F.max("docs").over(same)).cast("long"))


def align_tokens(docs: DataFrame, a_path: str, b_path: str, **derived: Column) -> DataFrame:
    """Aligned tokens of every text: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``,
    ``count_sum`` and ``groups``.

    A reads a space and the text, B the text, before which it puts a space.  Tokens of A and B link if
    they share a group, which ends where a token of each ends.  ``n_best`` counts the links whose pair
    is the most common one of its id of A, ``count_sum`` adds up how many texts hold each link's pair.
    ``groups`` lists the ids: ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those whose tokens
    don't give back their bytes, have zeros and an empty text.  Each row is a text of its own.
    ``derived`` columns are computed from ``groups`` where it is stored; who needs only those doesn't
    send the long lists through a shuffle.

    The most common pairs go to every task; the others, each in few texts, are joined by a shuffle.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = pair_counts(docs, a_path, b_path).checkpoint()
    scale = F.floor(F.log2("docs")).cast("int")
    least, held = 64, 0
    for row in counts.groupBy(scale.alias("scale")).count().orderBy(F.desc("scale")).collect():
        held += row["count"]
        if held > COMMON_PAIRS:
            break
        least = row["scale"]
    common = counts.where(scale >= least).toPandas().sort_values("pair")
    # A last pair that doesn't exist keeps look-ups in range.
    shared = spark.sparkContext.broadcast(tuple(np.append(common[c].to_numpy("i8"), -1) for c in ("pair", "docs", "best")))

    path = scratch_path(spark, "aligned")
    rows = (docs.mapInArrow(_scored(a_path, b_path, shared), ALIGNED)
            .withColumns({"row": F.monotonically_increasing_id(), **derived}))
    rows.write.option("compression", "zstd").parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    rest = (rows.select("row", F.inline("others")).join(counts.where(scale < least), "pair")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("more_best"),
                                F.sum(F.col("times") * F.col("docs")).alias("more_sum")))
    zero = F.lit(0).cast("long")
    return (rows.join(rest, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more_sum", zero)).alias("count_sum"), "groups", *derived))
