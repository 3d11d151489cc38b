"""Token ids of texts from a bounded cache of their segments.

Words repeat, so a text is cut where no token can reach across, and only segments
not seen lately are encoded, many at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

CHUNK_CHARS = 1_000_000
CACHE_SEGMENTS = 150_000


class SegmentEncoder:
    """Encodes texts to bytes of little-endian unsigned 32-bit ids.

    ``split`` cuts a text into segments that can be encoded apart; ``encode``
    maps a list of distinct segments to their ids as bytes.
    """

    def __init__(self, split: Callable[[str], list[str]],
                 encode: Callable[[list[str]], Iterable[bytes]]):
        self.split, self.encode, self.known = split, encode, {}

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        chunk, size = [], 0
        for text in texts:
            chunk.append(text or "")
            size += len(chunk[-1])
            if size >= CHUNK_CHARS:
                yield from self._chunk(chunk)
                chunk, size = [], 0
        yield from self._chunk(chunk)

    def _chunk(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > CACHE_SEGMENTS:
            self.known = {}
        parts = [self.split(text) for text in texts]
        new = list(set().union(*parts) - self.known.keys())
        self.known.update(zip(new, self.encode(new)))
        for segments in parts:
            yield b"".join(map(self.known.__getitem__, segments))
