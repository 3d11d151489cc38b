"""Toxicity from a weighted finite-state grammar of clauses.

Insults and threats carry weights learned from labelled documents on top of a short
built-in list.  Transducers for insults, threats, negation and reported speech are composed into
one that reads each clause: an insult aimed at somebody counts more, a threat only if it is
aimed, and negated or reported ones count less.  A document's score follows from the sum over
its clauses and the text's length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English, German, French and Spanish words by their part in a clause.
INSULTS = """idiot moron stupid scum loser pathetic worthless disgusting dumpfbacke trottel
    abschaum crétin connard imbécile estúpido imbécil escoria""".split()
THREATS = "kill hurt destroy strangle töten umbringen tuer frapper matar golpear".split()
WORDS = {
    "target": """you your yourself he she they him her them du ihr dich euch er sie tu vous il elle
        ils elles tú usted ustedes él ella ellos ellas""".split(),
    "negation": "not no never isn aren don nicht kein keine nie pas jamais nunca ni".split(),
    "report": """said says wrote claimed called quoted sagte schrieb behauptete dit écrit appelé dijo
        escribió llamó""".split(),
}
CLASS_OF = {word: kind for kind, words in WORDS.items() for word in words}
CLAUSE = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7)  # letters of a stem that stands for all words that begin with it

# Transducers read a clause class by class: (state, class) -> (state, class passed on, factor on
# the weight).  A missing arc keeps the state and passes the class on; "*" stands for all other
# classes.  A "hit" adds the weight of the latest insult or threat to the clause.
INSULT = {
    ("plain", "insult"): ("plain", "hit", 1.0), ("plain", "target"): ("aimed", "target", 1.0),
    ("aimed", "insult"): ("aimed", "hit", 1.5),
}
# Only a threat to somebody counts, named before it or after.
THREAT = {
    ("plain", "target"): ("aimed", "target", 1.0), ("plain", "threat"): ("open", "open", 1.0),
    ("open", "target"): ("aimed", "hit", 1.5), ("open", "threat"): ("open", "open", 1.0),
    ("aimed", "threat"): ("aimed", "hit", 1.5),
}
# A negation reaches over one other word, as in "not an idiot".
NEGATION = {
    ("plain", "negation"): ("negated", "other", 1.0), ("negated", "negation"): ("plain", "other", 1.0),
    ("negated", "hit"): ("plain", "hit", 0.5), ("negated", "open"): ("negated", "other", 1.0),
    ("negated", "other"): ("near", "other", 1.0), ("negated", "*"): ("plain", "other", 1.0),
    ("near", "hit"): ("plain", "hit", 0.5), ("near", "open"): ("negated", "other", 1.0),
    ("near", "*"): ("plain", "other", 1.0),
}
REPORT = {("plain", "report"): ("reported", "other", 1.0), ("reported", "hit"): ("reported", "hit", 0.6)}
CLASSES = ("insult", "threat", "target", "negation", "report", "other")


def _step(arcs: dict, state, kind: str) -> tuple:
    return arcs.get((state, kind)) or arcs.get((state, "*"), (state, kind, 1.0))


def compose(first: dict, second: dict) -> dict:
    """One transducer that does the work of ``second`` on what ``first`` passes on."""
    arcs, open_states, seen = {}, [("plain", "plain")], set()
    while open_states:
        state = open_states.pop()
        if state in seen:
            continue
        seen.add(state)
        for kind in CLASSES:
            left, passed, factor = _step(first, state[0], kind)
            right, out, more = _step(second, state[1], passed)
            arcs[_name(state), kind] = (_name((left, right)), out, factor * more)
            open_states.append((left, right))
    return arcs


def _name(state: tuple[str, str]) -> str:
    return "plain" if state == ("plain", "plain") else "/".join(state)


GRAMMAR = reduce(compose, (INSULT, THREAT, NEGATION, REPORT))


def clause_score(classes: list[tuple[str, float]]) -> float:
    """Sum of a clause's hits; ``classes`` are its words' classes and the weights of their terms."""
    state, held, total = "plain", 0.0, 0.0
    for kind, weight in classes:
        held = weight or held
        state, out, factor = GRAMMAR[state, kind]
        if out == "hit":
            total += held * factor
    return total


@dataclass
class ToxicityModel:
    """Weights of words and of stems (``abcd*``), and the curve from sum to score."""

    weights: dict[str, float]
    intercept: float = -3.0
    slope: float = 4.0
    pattern: re.Pattern = field(init=False, repr=False)

    def __post_init__(self):
        ends = sorted((re.escape(w[:-1]) if w[-1] == "*" else re.escape(w) + r"\b") for w in self.weights)
        self.pattern = re.compile(r"\b(?:" + "|".join(ends) + ")")

    def weight(self, word: str) -> float:
        found = [self.weights.get(word, 0.0), *(self.weights.get(word[:n] + "*", 0.0) for n in STEMS)]
        return max(found)

    def classed(self, word: str) -> tuple[str, float]:
        """Class and weight of a word; learned terms count as insults."""
        weight = self.weight(word)
        if weight:
            return ("threat" if word in THREATS else "insult"), weight
        return CLASS_OF.get(word, "other"), 0.0

    def evidence(self, text: str | None) -> float:
        """Sum of the clause scores of the whole text; 0 for null and empty texts.

        Over 1,000 characters it is divided by the root of the length in thousands, as long
        texts gather chance hits.
        """
        text, total = (text or "").lower(), 0.0
        if not self.pattern.search(text):
            return total
        for clause in CLAUSE.split(text):
            if self.pattern.search(clause):
                total += clause_score([self.classed(w) for w in WORD.findall(clause)])
        return total / math.sqrt(max(1.0, len(text) / 1000))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-self.intercept - self.slope * math.log1p(self.evidence(text))))


def _terms(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}


def sample_labels(labels: DataFrame, size: int = 4000) -> DataFrame:
    """``doc_id`` and ``toxic`` of at most ``size`` documents of each label, 1 and 0, chosen by
    a hash of the id, so the sample is bounded and small enough to send to every executor."""
    known = labels.select("doc_id", "toxic").where("doc_id is not null").distinct()
    return F.broadcast(known.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(size).unionByName(
        known.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(size)))


def fit(labelled: DataFrame, most_terms: int = 500) -> ToxicityModel:
    """Learn weights and curve from ``text`` and ``toxic`` (1 or 0), each text counted once.

    ``labelled`` is a bounded sample, as ``sample_labels`` draws it.  A term needs to occur
    in 2 % of the toxic documents, 5 at least, and 20 times as often there as elsewhere; the
    ``most_terms`` commonest go into the model.  If a label is missing, the built-in words
    and curve remain.
    """
    rows = (labelled.select("text", "toxic").where("toxic in (0, 1)").dropDuplicates()
            .repartition(F.xxhash64("text")).checkpoint())

    def terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = frame["text"].map(lambda t: list(_terms(t)), na_action=None)
            rows = pd.DataFrame({"term": found, "toxic": frame["toxic"]}).explode("term").dropna()
            yield rows.astype({"term": object})

    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    weights = {w: 1.0 for w in INSULTS} | {w: 1.0 for w in THREATS}
    if not bad or not good:
        return ToxicityModel(weights)
    ratio = ((F.col("bad") + 0.5) / (bad + 1)) / ((F.col("good") + 0.5) / (good + 1))
    learned = (rows.mapInPandas(terms, "term string, toxic int").groupBy("term")
               .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
               .where((F.col("bad") >= max(5, 0.02 * bad)) & (ratio >= 20))
               .orderBy(F.desc("bad"), F.length("term"), "term").limit(most_terms).collect())
    # Of a stem and the longer terms under it, the longest that explains nearly as much stays.
    specific = [r for r in learned if not (r.term[-1] == "*" and any(
        x.term != r.term and x.term.startswith(r.term[:-1]) and x.bad >= 0.8 * r.bad for x in learned))]
    weights |= {r.term: 1.0 + math.log((r.bad + 0.5) / (r.good + 0.5)) / 10 for r in specific}
    plain = ToxicityModel(weights)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(plain.evidence)

    points = rows.select("toxic", evidence("text").alias("e")).toPandas()
    plain.intercept, plain.slope = _logistic(np.log1p(points["e"].to_numpy()), points["toxic"].to_numpy())
    return plain


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Intercept and slope by Newton steps, both labels weighing the same."""
    design = np.column_stack([np.ones(len(x)), x])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (share * (p - y)) + ridge * np.array([0, 1]) * beta / 100
        curve = (design * (share * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2) / 100
        beta = beta - np.linalg.solve(curve, slope)
    return float(beta[0]), float(beta[1])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; higher is likelier toxic."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    return score.asNondeterministic()(text)
