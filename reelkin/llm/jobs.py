"""Jobs that run the corpus operators on a data directory.

The directory contains ``documents`` (``doc_id, text, lang, source, n_chars``) and, for the jobs that need them,
``labels`` (``doc_id, quality``) and ``benchmark`` (``item_id, text``). Jobs that train a model hold out one fold
of the documents for evaluation.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    xxhash64,
)

from reelkin.errors import SettingsError
from reelkin.llm.byte_bpe import Tokenizer, round_trip
from reelkin.llm.classifier import classify, train_classifier
from reelkin.llm.contamination import find_contamination
from reelkin.llm.frames import in_fold, text_or_empty
from reelkin.llm.languages import identify_languages, learn_profiles
from reelkin.llm.lattice import Vocabulary
from reelkin.llm.licenses import scan_licenses
from reelkin.llm.likelihood import score_documents
from reelkin.llm.minhash import SimilarityConfig
from reelkin.llm.near_copies import group_near_duplicates
from reelkin.llm.passages import deduplicate_passages
from reelkin.llm.rules import score_by_rules
from reelkin.llm.sharding import assign_shards
from reelkin.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
# Bytes that each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a slot in one of `shards` shards balanced by byte size, and checksum its text."""
    text = text_or_empty().cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("content"),
    )
    assigned = assign_shards(
        manifest, shards, size=col("size"), key=col("content"), tie=col("doc_id")
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = Tokenizer.from_rank_file(tokenizer_file(RANK_FILE, tokenizer_dir))
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under subword and word-frequency models of the corpus."""
    vocabulary = Vocabulary.from_model_file(tokenizer_file(PIECE_FILE, tokenizer_dir))
    return score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, held_out=in_fold(7, 2)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on the labelled documents and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    predictions = identify_languages(
        documents, learn_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 on four-word shingles, marking each cluster's first as kept."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return deduplicate_passages(read_table(spark, data_dir, "documents"))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Train a quality classifier on the labelled documents and score every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    scored = classify(documents, train_classifier(documents, labels.filter(~held_out)))
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document, along with the best-matching passage."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and hash the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def rule_verdicts(
    spark: SparkSession, data_dir: str, min_words: int = 50, min_quality: float = 0.5
) -> DataFrame:
    """Flag short or highly repetitive documents, and classify the rest by a weighted vote of the quality rules."""
    base_failed = (col("n_words") < min_words) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    return score_by_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= min_quality)).alias("kept"),
        "quality",
        array_join("against", ",").alias("against"),
    )
