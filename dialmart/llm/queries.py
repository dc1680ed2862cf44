"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.llm.chat import render_per_speaker
from dialmart.llm.embeddings import cluster_embeddings
from dialmart.llm.languages import identify_languages, train_language_model
from dialmart.llm.mixing import plan_mix
from dialmart.llm.packing import chunk_documents, pack_chunks
from dialmart.llm.quality import score_quality
from dialmart.llm.scoring import score_documents
from dialmart.llm.simhash import cluster_by_simhash
from dialmart.llm.substrings import remove_repeats
from dialmart.llm.texts import in_fold
from dialmart.sources.datasets import get_table_path

# Weights are assigned round-robin to sources in name order. The total budget is 1.5x the corpus.
SOURCE_WEIGHTS, MIX_SHARE = (3, 1, 2), 1.5


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability, holding out one seventh of the corpus from training."""
    held_out = in_fold(7, 2)
    scores = score_documents(_table(spark, data_dir, "documents"), training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures, its probability of being good and its `kept` flag."""
    scored = score_quality(_table(spark, data_dir, "documents"))
    measure_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *measure_cols, "base_failed", "kept", "quality")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's placement and checksum."""
    docs = _table(spark, data_dir, "documents")
    chunks = (
        chunk_documents(docs)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )
    return pack_chunks(chunks, docs.count()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a hash of the remainder."""
    deduplicated = remove_repeats(_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a training example for each of its participants."""
    return render_per_speaker(_table(spark, data_dir, "conversations"))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out one fifth of the corpus from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.array_join("languages.lang", ",").alias("languages"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its cluster's minimum id."""
    return cluster_embeddings(_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    docs = _table(spark, data_dir, "documents")
    return plan_mix(docs, SOURCE_WEIGHTS, MIX_SHARE).drop("text_hash")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))
