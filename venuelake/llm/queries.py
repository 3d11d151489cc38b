"""The operators over whole tables: functions of a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.llm import quality_rules, toxicity
from venuelake.llm.batches import bound_batches
from venuelake.llm.decontamination import contaminated
from venuelake.llm.jaccard_join import jaccard_components
from venuelake.llm.line_dedup import drop_repeated_lines
from venuelake.llm.manifest import folded, proof_digest, row_digest, with_proofs
from venuelake.llm.repeated_passages import repeated_passages
from venuelake.llm.secret_scan import STRONG, secret_spans
from venuelake.llm.sentence_pieces import with_pieces
from venuelake.llm.sharding import assign_shards
from venuelake.llm.token_alignment import align_tokens
from venuelake.llm.token_counts import length_histogram, token_count
from venuelake.llm.training_order import read_shards, training_sequences, write_shards
from venuelake.session import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how similar the passage is."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as fixed-length token sequences, written as shards in a shuffled training order."""
    path = scratch_path(spark, "training_shards")
    write_shards(training_sequences(spark, table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS)), path)
    return read_shards(spark, path)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the passages of 50 words or more that other documents hold too."""
    return repeated_passages(table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (with_pieces(docs, tokenizer_file(PIECE_MODEL))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of texts that share nine tenths of their word triples."""
    return jaccard_components(table(spark, folder, "documents"), words=3, percent=90)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = toxicity.fit(docs.join(toxicity.sample_labels(labels.where(~held_out)), "doc_id"))
    score = toxicity.toxicity_score(F.col("text"), model)
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 shards, and its shard among 25."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return assign_shards(docs)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    spans = F.split("spans", ",")

    def of(*kinds: str):
        return F.filter(spans, lambda s: F.substring_index(s, ":", 1).isin(*kinds))

    return (table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))
            .select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in STRONG],
                    F.sha2(F.array_join(of(*STRONG), ",").cast("binary"), 256).alias("base_sha256"), "spans"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents have each token length, with totals for every context limit."""
    count = token_count(F.col("text"), tokenizer_file(BYTE_RANKS))
    return length_histogram(table(spark, folder, "documents").select(count.alias("n_tokens")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the risk-controlled rules keep it."""
    measures = quality_rules.text_measures(table(spark, folder, "documents")).checkpoint()
    cutoffs = quality_rules.fit_cutoffs(measures, table(spark, folder, "labels"))
    return quality_rules.judge(measures, cutoffs).drop("lang")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its SentencePiece tokens."""
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return align_tokens(table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_MODEL),
                        groups_sha256=digest).drop("groups")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a tree of digests, and a trial of it on altered texts.

    In half of the documents the trial deletes the line breaks; those that had any must no
    longer lead to the root.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    joined = F.replace("text", F.lit("\n"), F.lit(""))
    leaves = table(spark, folder, "documents").select(
        "doc_id", "source", row_digest(*map(F.col, fields), F.col("text")).alias("leaf"),
        F.when(altered, row_digest(*map(F.col, fields), joined)).alias("altered_leaf"))
    return (with_proofs(leaves, group="source", order="doc_id", leaf="leaf")
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                    folded(F.coalesce("altered_leaf", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents after lines that five or more of them share are left in one only."""
    return (drop_repeated_lines(table(spark, folder, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
