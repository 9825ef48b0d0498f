"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return the
columns in `COLUMNS`; any other input column is ignored. Null values in ``lang``, ``source`` and ``n_chars`` pass
through, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct, when, xxhash64

from reelkin.llm.byte_bpe import Tokenizer, encode
from reelkin.llm.contamination import find_contamination
from reelkin.llm.frames import lookup_join, use_small_batches
from reelkin.llm.jobs import RANK_FILE, read_table, tokenizer_file
from reelkin.llm.languages import identify_languages, is_rejected, learn_profiles
from reelkin.llm.near_copies import group_near_duplicates
from reelkin.llm.passages import deduplicate_passages
from reelkin.sources.scratch import (
    materialize,
    row_count,
    new_scratch_path,
    scratch_scope,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in the corpus.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    use_small_batches(spark)
    predictions = identify_languages(_with_content_ids(docs), learn_profiles(docs))
    return _drop_rejected(docs, predictions.filter(is_rejected()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Rows that share a retained id and text are collapsed into one. Rows with a null id or no words are not grouped.
    """
    use_small_batches(spark)
    status_counts = (
        group_near_duplicates(docs)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged = materialize(status_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = lookup_join(
        docs.select(COLUMNS), flagged.select("doc_id"), "doc_id", "left_anti"
    )
    duplicate_ids = materialize(flagged.filter("kept").select("doc_id"))
    if not row_count(duplicate_ids):
        return unique_docs
    duplicate_rows = lookup_join(
        docs.select(COLUMNS), duplicate_ids, "doc_id", "left_semi"
    )
    deduplicated = duplicate_rows.groupBy("doc_id", "text").agg(
        F.min(struct(COLUMNS[2:])).alias("rest")
    )
    return unique_docs.unionByName(deduplicated.select("doc_id", "text", "rest.*"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Null and empty texts, rows with a null id and rows that only
    duplicate text under the same id are left unchanged.
    """
    use_small_batches(spark)
    deduplicated = deduplicate_passages(docs, carry=COLUMNS[2:]).filter(
        ~col("changed") | (col("text") != "")
    )
    n_chars = when(col("changed"), length("text")).otherwise(col("n_chars"))
    return deduplicated.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Each row is evaluated on its own text, even if its id is null or duplicated. Null and empty texts are kept.
    """
    contamination = find_contamination(
        _with_content_ids(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _drop_rejected(docs, contamination.filter(col("n_hit") > 0))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``(doc_id, n_tokens, ids, lossless)``.

    ``lossless`` is true if the token ids decode back to the original text. Null or empty text produces no tokens.
    Duplicate rows and null ids are kept.
    """
    use_small_batches(spark)
    return encode(docs, Tokenizer.from_rank_file(tokenizer_file(RANK_FILE)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory and return the final result.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back. Its intermediate
    tables are released before the next stage starts.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


def _content_hash() -> Column:
    return xxhash64("doc_id", "text")


def _with_content_ids(docs: DataFrame) -> DataFrame:
    """Key each text by a hash of its id and content, so ids are never null and differ between distinct texts."""
    return docs.select(_content_hash().alias("doc_id"), "text")


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose content id (see `_with_content_ids`) appears in `rejected`."""
    keyed = docs.select(*COLUMNS, _content_hash().alias("key"))
    return lookup_join(
        keyed,
        rejected.select(col("doc_id").alias("key")).distinct(),
        "key",
        "left_anti",
    ).drop("key")
