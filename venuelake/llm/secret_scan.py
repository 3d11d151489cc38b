"""Secret scans that link the parts of a credential.

Strong matches (assignments, access ids, long hex runs) stand alone.  Weak ones, an
opaque token, an account name or an endpoint, are common in clean text and count only
if a complementary part lies in the same scope.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Strong kinds: pattern, group measured and its least length.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
# Weak kinds and the part of a credential that each may be.
WEAK = {
    "account": ("identifier", re.compile(
        r"""\b(?:client_id|account|username|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""", re.ASCII | re.IGNORECASE)),
    # Addresses of services that need a login; ordinary web addresses stand in any text.
    "endpoint": ("endpoint", re.compile(
        r"\b(?:(?:jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://|https?://[^\s/@:\"'<>]+:[^\s/@\"'<>]+@)[^\s\"'<>]+", re.ASCII)),
    "opaque": ("secret", re.compile(
        r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])(?=[^0-9\s]{0,80}[0-9])[A-Za-z0-9+/_-]{32,}={0,2}")),
}
PART = {"assign": "secret", "access": "identifier", "hex": "secret", **{k: v[0] for k, v in WEAK.items()}}
SCOPE_CHARS = 300  # how far apart the parts of one credential may lie
KINDS = list(PART)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by start, then kind.

    A weak span is kept if a part of another role ends or starts within
    ``SCOPE_CHARS`` of it and one of the two is a secret.  Null and empty texts have none.
    """
    text = text or ""
    spans = [(kind, *m.span()) for kind, (pattern, group, least) in STRONG.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    weak = [(kind, *m.span()) for kind, (_, pattern) in WEAK.items() for m in pattern.finditer(text)]
    taken = _united((s, e) for _, s, e in spans)
    weak = [w for w in weak if not _near(taken, w[1], w[2], 0)]
    if weak:
        roles: dict[str, list[tuple[int, int]]] = {"identifier": [], "secret": [], "endpoint": []}
        for kind, start, end in spans + weak:
            roles[PART[kind]].append((start, end))
        roles = {role: _united(places) for role, places in roles.items()}
        for kind, start, end in weak:
            partners = ("identifier", "endpoint") if PART[kind] == "secret" else ("secret",)
            if any(_near(roles[p], start, end, SCOPE_CHARS) for p in partners):
                spans.append((kind, start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _united(places: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places in order, those that overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(places):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _near(places: list[tuple[int, int]], start: int, end: int, gap: int) -> bool:
    """Whether one of the sorted, disjoint places lies within ``gap`` of the span."""
    at = bisect_left(places, (end + gap,))
    return at > 0 and places[at - 1][1] > start - gap


def secret_spans(text: Column) -> Column:
    """All spans of a text as ``kind:start:end``, comma-joined; empty without any."""
    @F.pandas_udf("string")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([",".join(f"{k}:{a}:{b}" for k, a, b in find_secrets(t)) for t in texts], dtype=object)

    return scan(text)


def redact(text: Column) -> Column:
    """The text with each secret replaced by a mark that keeps a digest of it, not the secret."""
    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        return pd.Series([_redacted(t) for t in texts], dtype=object)

    return hide(text)


def _redacted(text: str | None) -> str | None:
    done, out = 0, []
    for _, start, end in find_secrets(text):
        if end > done:
            start = max(start, done)
            mark = hashlib.sha256(text[start:end].encode()).hexdigest()[:8]
            out += [text[done:start], f"[secret {mark}]"]
            done = end
    return "".join(out) + text[done:] if done else text
