"""64-bit hashes of the words and shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 2 ** 64)
# Each byte stands for a random number, so that hashes of short words are well spread.
BYTES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype="u8")


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers under which every bit depends on every other."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, "u8")
    steps[0] = 1
    return np.cumprod(steps)


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text the hashes of its words, A-Z lower-cased, cut at ASCII white space."""
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(chunk[-1]) + 1
        if size >= CHUNK_BYTES:
            yield from _chunk(chunk, size)
            chunk, size = [], 0
    if chunk:
        yield from _chunk(chunk, size)


def _chunk(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    raw = np.frombuffer(b"\n".join(texts) + b"\n", "u1")
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype("u1")
    ink = (raw != 32) & ((raw < 9) | (raw > 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[False], ink, [False]]).astype("i1")))
    start, end = edge[::2], edge[1::2]
    total = np.append(np.uint64(0), np.cumsum(BYTES[raw] * _powers(BASE, size)))
    words = mixed((total[end] - total[start]) * _powers(INVERSE, size)[start])
    cuts = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
    yield from np.split(words, cuts[:-1])


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words; fewer words make one shingle, none no shingle."""
    if not len(words):
        return words
    length = min(length, len(words))
    out = np.full(len(words) - length + 1, length, "u8")
    for i in range(length):
        out = mixed(out * np.uint64(BASE) + words[i:len(words) - length + 1 + i])
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
