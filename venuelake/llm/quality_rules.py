"""Quality rules whose cutoffs bound how many good documents they reject.

For each language and rule, labelled documents choose the strictest cutoff for which an
exact binomial bound keeps the share of good documents rejected under a limit, with the
error probability divided among all rules and languages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.llm.small_tables import broadcast_if_small

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words
LEAST_WORDS = 10


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, the stratum ``lang`` and counts over each whole text; null counts as empty.

    ``word_chars`` and ``n_symbols`` count code points.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in five-word windows that
    occur twice or more, first ones included.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    split = docs.select("doc_id", "lang", text.alias("text"), words.alias("words"), lines.alias("lines"))
    w = F.col("words")
    windows = F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)),
        lambda i: F.xxhash64(*[F.element_at(w, i + k) for k in range(WINDOW)])))
    hashed = split.select(
        "doc_id", "lang", F.size(w).cast("long").alias("n_words"),
        F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    g = F.col("windows")
    # Windows sorted by hash, then place, bring equal ones together.
    placed = F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return (hashed
            .withColumn("sorted", F.when(F.size(F.array_distinct(g)) < F.size(g), placed))
            .withColumn("twice", F.sort_array(F.transform(F.filter("sorted", lambda x, i: (
                (F.get("sorted", i - 1)["h"] == x["h"]) | F.coalesce(F.get("sorted", i + 1)["h"] == x["h"], F.lit(False)))),
                lambda x: x["at"])))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(
                "twice", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
                lambda s, at: F.struct((s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"), at.alias("last")),
                lambda s: s["n"]), F.lit(0).cast("long")))
            .select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))


# Each rule is a whole number of thousandths; higher is worse.
RULES = {
    "symbols": "ceil(1000 * n_symbols / greatest(word_chars, 1))",
    "repeats": "ceil(1000 * n_repeat_words / greatest(n_words, 1))",
    "dup_lines": "ceil(1000 * n_dup_lines / greatest(n_words, 1))",
    "word_length": "ceil(100 * abs(word_chars / greatest(n_words, 1) - 6))",
}


def allowed_rejections(good: Column, limit: float, error: float) -> Column:
    """The most rejections r with P(Binomial(good, limit) <= r) <= error; -1 if there is none.

    Rejecting r of ``good`` documents then shows, except with probability ``error``, that
    the true rate is under ``limit``.
    """
    odds = F.log(F.lit(limit / (1 - limit)))
    first = F.struct(F.lit(-1).cast("long").alias("r"), (good * F.log(F.lit(1 - limit))).alias("term"),
                     F.lit(0.0).alias("sum"))

    def add(s: Column, k: Column) -> Column:
        total = s["sum"] + F.exp(s["term"])
        following = s["term"] + F.log((good - k) / (k + 1.0)) + odds
        return F.when((s["r"] == k - 1) & (total <= error), F.struct(
            k.alias("r"), following.alias("term"), total.alias("sum"))).otherwise(s)

    # The bound passes the error level before the mean number of rejections.
    steps = F.sequence(F.lit(0).cast("long"), F.floor(good * limit))
    return F.aggregate(steps, first, add, lambda s: s["r"])


def fit_cutoffs(measures: DataFrame, labels: DataFrame, limit: float = 0.01, error: float = 0.05) -> DataFrame:
    """``lang``, ``rule`` and the largest value ``cutoff`` that the rule accepts.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good; other labels and null ids are
    left out.  The limit is shared among the rules, so it holds for all of them together.
    Languages with too few good documents have no cutoff and reject nothing.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    scores = F.explode(F.create_map(*[x for name, value in RULES.items()
                                      for x in (F.lit(name), F.expr(value))])).alias("rule", "value")
    counts = (measures.join(good, "doc_id").select(F.coalesce("lang", F.lit("")).alias("lang"), scores)
              .groupBy("lang", "rule", "value").agg(F.count(F.lit(1)).alias("n")))
    rule = Window.partitionBy("lang", "rule")
    above = rule.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    strata = counts.select("lang").distinct().count()
    tests = max(1, len(RULES) * strata)
    return (counts.withColumns({"rejected": F.coalesce(F.sum("n").over(above), F.lit(0)),
                                "good": F.sum("n").over(rule)})
            .where(F.col("rejected") <= allowed_rejections(F.col("good"), limit / len(RULES), error / tests))
            .groupBy("lang", "rule").agg(F.min("value").alias("cutoff")))


def judge(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to ``measures``.

    Too short or too repetitive texts fail in any language; the others are kept unless a
    rule's value passes its cutoff.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    table = cutoffs.groupBy("lang").pivot("rule", list(RULES)).agg(F.first("cutoff")).withColumnRenamed("lang", "stratum")
    table = broadcast_if_small(table.checkpoint())
    passed = reduce(lambda a, b: a & b, [
        F.coalesce(F.expr(value) <= F.col(name), F.lit(True)) for name, value in RULES.items()])
    return (measures.join(table, F.coalesce("lang", F.lit("")) == F.col("stratum"), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & passed)
            .drop("stratum", *RULES))
