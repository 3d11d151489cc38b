"""Turns raw documents into clean token ids, stage by stage.

Each stage takes (spark, docs, folder of the tables) and returns what it keeps; ``run``
writes every stage's result and reads it again, so a lost executor repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.llm import toxicity
from venuelake.llm.batches import bound_batches
from venuelake.llm.decontamination import contaminated
from venuelake.llm.jaccard_join import jaccard_components
from venuelake.llm.queries import PIECE_MODEL, table, tokenizer_file
from venuelake.llm.secret_scan import redact
from venuelake.llm.sentence_pieces import with_pieces
from venuelake.llm.small_tables import broadcast_if_small
from venuelake.session import scratch_path


# An id may be null or stand on several texts, so rows are known by their id and text together.
ROW = "_row_of_id_and_text"


def _rows(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _texts(rows: DataFrame) -> DataFrame:
    """The texts with the row in place of the id, for operators that know texts by an id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` but those in ``found``, whose ``doc_id`` is a row."""
    found = broadcast_if_small(found.select(F.col("doc_id").alias(ROW)).distinct().checkpoint())
    return rows.join(found, ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity score is one half or more."""
    labelled = docs.select("doc_id", "text").join(toxicity.sample_labels(table(spark, folder, "labels")), "doc_id")
    return docs.where(toxicity.toxicity_score(F.col("text"), toxicity.fit(labelled)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each component of near duplicates.

    Near duplicates share four fifths of their five-word shingles.
    Rows that repeat an id and its text count as one document.  Null ids come last.
    """
    bound_batches(spark)
    rows = _rows(docs)
    groups = jaccard_components(_texts(rows), words=5, percent=80).checkpoint()
    repeated = broadcast_if_small(groups.groupBy(F.col("doc_id").alias(ROW)).count().where("count > 1").select(ROW).checkpoint())
    single = rows.join(repeated, ROW, "left_anti").unionByName(rows.join(repeated, ROW, "left_semi").dropDuplicates([ROW]))
    # Components of one row, nearly all of them, need no choice.
    linked = groups.groupBy("component_id").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    members = groups.join(linked.select("component_id"), "component_id").select(F.col("doc_id").alias(ROW), "component_id").distinct()
    members = members.join(rows.select(ROW, "doc_id").distinct(), ROW).checkpoint()
    kept = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias("kept"))
    return _without(single, members.join(kept, "component_id").where(F.col(ROW) != F.col("kept")).select(F.col(ROW).alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _rows(docs)
    return _without(rows, contaminated(_texts(rows), table(spark, folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    bound_batches(spark)
    return (docs.withColumn("text", redact(F.col("text")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every text, four little-endian bytes each."""
    bound_batches(spark)
    pieces = with_pieces(docs.select("doc_id", "lang", "source", "text"), tokenizer_file(PIECE_MODEL))
    return pieces.select("doc_id", "lang", "source",
                         (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the whole documents table and return the last one's result."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
