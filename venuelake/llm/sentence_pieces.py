"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The symbols of many words lie in one flat array.  In each round every word finds
its best-ranked pair by a segmented minimum, all words merge theirs at once,
leftmost first, and the array is compacted; rounds end when no word has a pair left.
A very long word, such as embedded base64 data, would need a round for almost each of its
pairs, so its pairs wait in a heap instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelake.llm.segments import SegmentEncoder

SPACE = "▁"
ROWS = 500
LONG_WORD = 1000  # characters
NO_PAIR = np.iinfo(np.int64).max
RUNS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceModel:
    """A byte-fallback BPE model whose normaliser only marks spaces.

    Ranks order pieces by falling score, equal scores alike.  Merging all copies of
    a pair in a word at once equals merging them one by one only if no piece that
    contains the merged piece ranks as well or better; for the other pieces
    (``alone``) a word merges its leftmost copy only.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = self.size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        pieces = [model.id_to_piece(i) for i in range(size)]
        ids = {p: i for i, p in enumerate(pieces) if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces that reach over a space aren't supported")
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "i4")
        scores = np.array([model.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        self.alone = np.zeros(size, bool)
        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = i
                for part in (left, right):
                    if part is not None and rank[i] <= rank[part]:
                        self.alone[part] = True
        self.keys = np.array(sorted(pairs), "i8")
        merged = np.array([pairs[k] for k in self.keys.tolist()], "i8")
        self.order = rank[merged] * size + merged  # best rank first; the piece is the remainder
        self.order_of = dict(zip(self.keys.tolist(), self.order.tolist()))
        # A character without a piece stands as -1 - code point until it is spelt in bytes.
        self.first = -1 - np.arange(0x110000, dtype="i8")
        self.first[:128] = self.byte_ids[:128]
        for piece, i in ids.items():
            if len(piece) == 1:
                self.first[ord(piece)] = i
        self.surface = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in range(size):
            if model.is_control(i):
                self.surface[i] = b""
        for b, i in enumerate(self.byte_ids.tolist()):
            self.surface[i] = bytes([b])
        self._segments = SegmentEncoder(self._split, self.merge)

    @staticmethod
    def _split(text: str) -> list[str]:
        """Words with the spaces before them; the model puts a space before each text."""
        words = text.split(" ")
        if "" not in words and SPACE not in text:
            return words
        return [w[1:] for w in RUNS.findall(SPACE + text.replace(" ", SPACE))] if text else []

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NO_PAIR)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word pair by pair, best rank first, then leftmost."""
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < end:
                left, right = symbols[at], symbols[after[at]]
                order = self.order_of.get(left * self.size + right) if min(left, right) >= 0 else None
                if order is not None:
                    heappush(heap, (order // self.size, at, order % self.size, left, right))

        for at in range(end):
            offer(at)
        gone = NO_PAIR
        while heap:
            _, at, piece, left, right = heappop(heap)
            follower = after[at]
            if symbols[at] != left or follower >= end or symbols[follower] != right:
                continue  # one of the two has been merged since
            symbols[at], symbols[follower] = piece, gone
            after[at] = after[follower]
            if after[at] < end:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [s for s in symbols if s != gone]

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, taken with one space before it, as 32-bit little-endian bytes."""
        if not words:
            return []
        length = np.fromiter(map(len, words), "i8", len(words)) + 1
        chars = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le", "surrogatepass"), "<u4")
        done_symbols, done_words = [], []
        symbols, word = self.first[chars], np.repeat(np.arange(len(words)), length)
        if length.max() > LONG_WORD:
            for i in np.flatnonzero(length > LONG_WORD).tolist():
                start = int(length[:i].sum())
                merged = self._merge_long(symbols[start:start + int(length[i])].tolist())
                done_symbols.append(np.array(merged, "i8"))
                done_words.append(np.full(len(merged), i))
            short = np.repeat(length <= LONG_WORD, length)
            symbols, word = symbols[short], word[short]
        inside = np.append(word[1:] == word[:-1], False)
        best = np.where(inside, self._pairs(symbols, np.append(symbols[1:], 0)), NO_PAIR)
        while len(symbols):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(start, len(word)))
            low = np.minimum.reduceat(best, start)
            ended = np.repeat(low == NO_PAIR, size)
            if ended.any():  # words without a pair leave the working arrays
                done_symbols.append(symbols[ended])
                done_words.append(word[ended])
                goes = ~ended
                symbols, word, best = symbols[goes], word[goes], best[goes]
                size, low = size[low != NO_PAIR], low[low != NO_PAIR]
                if not len(symbols):
                    break
            at = np.flatnonzero(best == np.repeat(low, size))
            new_word = np.append(True, word[at][1:] != word[at][:-1])
            run = np.append(True, np.diff(at) != 1) | new_word
            odd = (at - np.maximum.accumulate(np.where(run, at, 0))) % 2
            piece = best[at] % self.size
            at = at[(odd == 0) & (new_word | ~self.alone[piece])]
            symbols[at] = best[at] % self.size
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, best, at = symbols[keep], word[keep], best[keep], place[at]
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            near = np.flatnonzero(changed)
            after = np.minimum(near + 1, len(symbols) - 1)
            best[near] = np.where((after > near) & (word[near] == word[after]),
                                  self._pairs(symbols[near], symbols[after]), NO_PAIR)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        spelt = symbols < 0
        if spelt.any():
            raw = [chr(-1 - c).encode("utf-8", "surrogatepass") for c in symbols[spelt].tolist()]
            times = np.ones(len(symbols), "i8")
            times[spelt] = [len(b) for b in raw]
            symbols, word, spelt = (np.repeat(x, times) for x in (symbols, word, spelt))
            symbols[spelt] = self.byte_ids[np.frombuffer(b"".join(raw), "u1")]
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        ids = symbols.astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts) -> list[bytes]:
        """Ids of each text between the begin and end ids; null counts as empty."""
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        return [begin + ids + end for ids in self._encoded(texts)]

    def _encoded(self, texts):
        texts = [t or "" for t in texts]
        for text, ids in zip(texts, self._segments(texts)):
            yield ids if text else b""

    def decode(self, ids: bytes) -> str:
        """The text of ids: pieces joined, without the space that encoding put first."""
        joined = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> PieceModel:
    return PieceModel(path)


def with_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``ids`` and ``decoded`` in place of ``text``; columns of these names are replaced.

    ``ids`` are 32-bit little-endian numbers, begin and end ids included.  Null and empty texts
    have only those two and decode to an empty text.
    """
    docs = docs.drop("ids", "decoded").withColumn("text", F.col("text").cast("string"))
    others = [c for c in docs.columns if c != "text"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):  # few rows at a time bound the memory
                part = batch.slice(start, ROWS)
                ids = model.encode(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in others), pa.array(ids, pa.binary()),
                     pa.array(map(model.decode, ids), pa.string())], [*others, "ids", "decoded"])

    schema = T.StructType([docs.schema[c] for c in others]).add("ids", "binary").add("decoded", "string")
    return docs.mapInArrow(pieces, schema)
