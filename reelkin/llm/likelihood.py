"""Document probabilities under a subword unigram model, summed over all segmentations.

No piece spans two words, so a document's lattice is the product of its words' lattices and an end token.
Each distinct word in the corpus is therefore scored once, and the word scores are summed per document.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from reelkin.limits import Limits
from reelkin.llm.batches import (
    as_bytes,
    as_list_array,
    iter_chunks,
    segment_ids,
    split_words,
)
from reelkin.llm.frames import document_id, text_or_empty
from reelkin.llm.lattice import Lattice, Vocabulary, build_piece_trie
from reelkin.operators.skew import find_hot_keys, salted_join
from reelkin.sources.scratch import discard, materialize

TEXT_CHUNK_BYTES = 4 << 20
LATTICE_CHUNK_BYTES = 32 << 10
# The vocabulary's initial probabilities act as a prior with this total pseudocount.
PRIOR_PIECES = 10_000
# The most frequent words are broadcast, which keeps most tokens out of the join. The broadcast table is bounded by
# this word length and by `common_words`. All other words are joined, with hot keys salted, so scores are unaffected.
COMMON_WORD_BYTES = 48
# Word-level columns that are summed per document.
_SUMS = ("n_known", "base_score", "score")


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    *,
    passes: int = 2,
    common_words: int = 200_000,
) -> DataFrame:
    """Train on the rows where `held_out` is not true, then score every row.

    Texts are split on ASCII whitespace, with A to Z lower-cased, and one end token is appended.

    Args:
        passes: number of expectation-maximisation iterations that re-estimate the vocabulary's probabilities
            from all training words. The pieces never change, and 0 leaves their scores unchanged.
        common_words: maximum number of words whose scores are broadcast rather than joined.

    Returns:
        ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` (the baseline log10 probability from word counts with add-one smoothing) and ``score``
        (the log10 probability under the subword model). A null or empty text is just the end token, and texts
        and words are never truncated. Duplicate rows are counted and scored separately, and null ids are
        preserved. Without training rows the vocabulary's initial scores are used. Empty input returns no rows.
    """
    docs = documents.select(
        document_id(), text_or_empty(), coalesce(held_out, lit(False)).alias("held_out")
    )
    partial_counts = docs.drop("doc_id").mapInArrow(
        _count_words, "word string, seen long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("seen").alias("seen"))
    )
    train_words = word_counts.filter(col("seen") > 0)
    n_words, n_distinct = train_words.agg(
        coalesce(F.sum("seen"), lit(0)), F.count("*")
    ).first()
    n_end_tokens = docs.filter(~col("held_out")).count()
    n_tokens = n_words + n_end_tokens
    log_total = math.log10(n_tokens + n_distinct + (n_end_tokens > 0) + 1)

    trie = documents.sparkSession.sparkContext.broadcast(
        build_piece_trie(vocabulary.pieces)
    )
    prior = PRIOR_PIECES * vocabulary.probabilities
    weights, end_weight = _log_probabilities(
        prior + n_words * vocabulary.probabilities, n_end_tokens + 1
    )
    for _ in range(passes):
        weights, end_weight = _log_probabilities(
            prior + _expected_counts(train_words, trie, weights), n_end_tokens + 1
        )

    lexicon = materialize(
        _with_scores(word_counts, trie, weights).withColumns(
            {
                "n_known": (col("seen") > 0).cast("double"),
                "base_score": log10(col("seen") + 1) - log_total,
            }
        )
    )
    discard(word_counts)
    return _sum_over_words(
        docs, lexicon, _most_frequent_words(lexicon, n_words, common_words)
    ).select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + int(n_end_tokens > 0)).cast("long").alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + (math.log10(n_end_tokens + 1) - log_total)).alias(
            "base_score"
        ),
        (col("score") + end_weight / math.log(10)).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct words with their counts in its training rows."""
    for chunk in iter_chunks(batches, TEXT_CHUNK_BYTES):
        words = split_words(chunk["text"])
        held_out = np.repeat(
            chunk["held_out"].to_numpy(zero_copy_only=False), words.lengths
        )
        train_counts = np.bincount(
            words.codes[~held_out], minlength=len(words.vocabulary)
        )
        yield pa.record_batch({"word": words.vocabulary, "seen": train_counts})


def _log_probabilities(
    piece_counts: np.ndarray, end_count: int
) -> tuple[np.ndarray, float]:
    total = piece_counts.sum() + end_count
    return np.log(piece_counts / total), math.log(end_count / total)


def _expected_counts(
    train_words: DataFrame, trie: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected count over all training words. Collects one value per piece to the driver."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(trie.value, weights)
        counts = np.zeros(len(weights))
        for chunk in iter_chunks(batches, LATTICE_CHUNK_BYTES, column="word"):
            counts += lattice.expected_counts(
                as_bytes(chunk["word"]), chunk["seen"].to_numpy()
            )
        piece_ids = np.flatnonzero(counts)
        yield pa.record_batch({"piece": piece_ids, "uses": counts[piece_ids]})

    totals = np.zeros(len(weights))
    for piece, count in (
        train_words.mapInArrow(count_pieces, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .collect()
    ):
        totals[piece] = count
    return totals


def _with_scores(
    word_counts: DataFrame, trie: Broadcast, weights: np.ndarray
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(trie.value, weights)
        for chunk in iter_chunks(batches, LATTICE_CHUNK_BYTES, column="word"):
            yield chunk.append_column(
                "score",
                pa.array(lattice.log_marginals(as_bytes(chunk["word"])) / math.log(10)),
            )

    return word_counts.mapInArrow(score_batches, "word string, seen long, score double")


def _most_frequent_words(lexicon: DataFrame, n_words: int, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent words. A minimum count caps the sort at ``25 * limit`` rows."""
    is_frequent = (col("seen") > n_words / (25 * limit + 1)) & (
        octet_length("word") <= COMMON_WORD_BYTES
    )
    return (
        lexicon.filter(is_frequent)
        .orderBy(desc("seen"), "word")
        .limit(limit)
        .select("word", *_SUMS)
        .toArrow()
    )


def _sum_over_words(
    docs: DataFrame, lexicon: DataFrame, frequent_words: pa.Table
) -> DataFrame:
    """Return each row's ``n_words`` and the sums of the lexicon's values over its words."""
    broadcast_words = docs.sparkSession.sparkContext.broadcast(
        frequent_words.combine_chunks()
    )

    def sum_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = {
            name: np.append(broadcast_words.value[name].to_numpy(), 0.0)
            for name in _SUMS
        }
        for chunk in iter_chunks(batches, TEXT_CHUNK_BYTES):
            words = split_words(chunk["text"])
            indices = (
                pc.index_in(words.vocabulary, broadcast_words.value["word"])
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            row_ids, is_rare = segment_ids(words.lengths), indices < 0
            sums = {
                name: np.bincount(row_ids, values[name][indices], len(chunk)).astype(
                    float
                )
                for name in _SUMS
            }
            rare_lists = as_list_array(
                words.vocabulary.take(words.codes[is_rare]),
                np.bincount(row_ids[is_rare], minlength=len(chunk)),
            )
            doc_columns = {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_words": words.lengths,
            }
            yield pa.record_batch(doc_columns | sums | {"rare": rare_lists})

    sums_ddl = ", ".join(f"{name} double" for name in _SUMS)
    partial_sums = docs.mapInArrow(
        sum_frequent_words,
        f"doc_id long, held_out boolean, n_words long, {sums_ddl}, rare array<string>",
    )
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_words = partial_sums.select("row", explode("rare").alias("word"))
    rare_scores = salted_join(
        rare_words,
        lexicon,
        find_hot_keys(rare_words, ["word"], Limits.of(rare_words).task_rows),
    ).select("row", *_SUMS)
    doc_aggs = [F.max(name).alias(name) for name in ("doc_id", "held_out", "n_words")]
    combined = partial_sums.drop("rare").unionByName(
        rare_scores, allowMissingColumns=True
    )
    return combined.groupBy("row").agg(
        *doc_aggs, *(F.sum(name).alias(name) for name in _SUMS)
    )
