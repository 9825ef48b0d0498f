"""Benchmark contamination detection using a positional inverted index. Uses DataFrame functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from reelkin.llm.frames import (
    SPANS_TYPE,
    nested_literal,
    let,
    lookup_join,
    merge_spans,
    text_or_empty,
    total_span_length,
)
from reelkin.llm.phrase_index import (
    build_index,
    document_lengths,
    find_phrases,
    term_of,
    extract_words,
)
from reelkin.sources.scratch import materialize


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Find benchmark word n-grams in each document.

    Args:
        benchmark: a table of ``(item_id, text)``.
        ngram_size: number of consecutive words to match. Shorter benchmark items must match in full.
        slop: how many positions a word may be displaced, to catch lightly edited copies. 0 matches exact phrases.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``items``
        (the distinct matched item ids, as sorted strings) and ``spans`` (the merged matches, as zero-based,
        half-open word ranges). Texts are never truncated; null texts have no words. Duplicate rows and null ids
        in `documents` are preserved. Duplicate items count once, and an item with a null id produces matches but
        is omitted from ``items``. An empty benchmark produces no matches.
    """
    if ngram_size < 1 or slop < 0:
        raise ValueError("a window needs a word, and the slop cannot be negative")
    ngrams = materialize(_benchmark_ngrams(benchmark, ngram_size))
    index = build_index(documents, ngrams.select(explode("terms").alias("term")))
    matches = materialize(
        find_phrases(index, ngrams.select("phrase", "terms").distinct(), slop)
    )

    matched_phrases = materialize(matches.select("row", "phrase").distinct())
    matched_items = lookup_join(
        matched_phrases, ngrams.select("phrase", "item"), "phrase"
    )
    items = matched_items.groupBy("row").agg(
        sort_array(collect_set("item")).alias("items")
    )
    hits = merge_spans(matches.select("row", "start", "stop"), "row").join(items, "row")
    spans = coalesce("spans", nested_literal([], SPANS_TYPE))
    return lookup_join(document_lengths(index), hits, "row", "left").select(
        "doc_id",
        "n_words",
        total_span_length(spans).alias("n_hit"),
        coalesce("items", nested_literal([], "array<string>")).alias("items"),
        spans.alias("spans"),
    )


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the benchmark's n-grams as distinct ``(item, terms)`` rows, with a hash of the terms as ``phrase``."""

    def to_ngrams(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - ngram_size + 1, lit(1)))
        return transform(starts, lambda start: F.slice(terms, start, ngram_size))

    terms = transform(extract_words(text_or_empty()), term_of)
    ngrams = benchmark.select(
        col("item_id").cast("string").alias("item"),
        explode(let(terms, to_ngrams)).alias("terms"),
    )
    return (
        ngrams.filter(size("terms") > 0)
        .distinct()
        .withColumn("phrase", xxhash64("terms"))
    )
