"""Positional inverted index with phrase and proximity search. Uses DataFrame functions only.

Postings keep the input's partitioning by document, so a frequent term's posting list is spread across all
tasks and building the index needs no shuffle.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    translate,
    when,
)

from reelkin.limits import Limits
from reelkin.llm.frames import (
    document_id,
    lookup_join,
    estimate_lookup_rows,
    text_or_empty,
)
from reelkin.sources.scratch import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# End-of-document sentinel term. Its position equals the document's word count.
END = ""


def extract_words(text: Column) -> Column:
    """Tokenize a text into words, preserving case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Lowercase only A-Z in a word. ``translate`` is slow, so it is used only for the words that need it."""
    return (
        when(octet_length(word) == length(word), lower(word))
        .when(
            word.rlike("[A-Z]"),
            translate(word, string.ascii_uppercase, string.ascii_lowercase),
        )
        .otherwise(word)
    )


def build_index(documents: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Return materialized postings ``(term, row, doc_id, position)`` for all words, plus one `END` per row.

    ``row`` uniquely identifies each input row, even with duplicate or null ids. A null text has no words. Pass
    `terms` if only its ``term`` values will be queried: other terms are dropped if it is small enough to broadcast.
    """
    keyed_df = documents.select(
        monotonically_increasing_id().alias("row"), document_id(), text_or_empty()
    )
    words_with_sentinel = concat(extract_words(col("text")), array(lit(END)))
    words = keyed_df.select(
        "row", "doc_id", posexplode(words_with_sentinel).alias("position", "word")
    )
    postings = words.select(
        coalesce(term_of(col("word")), lit(END)).alias("term"),
        "row",
        "doc_id",
        "position",
    )
    if terms is not None:
        query_terms = materialize(
            terms.select("term")
            .union(terms.sparkSession.range(1).select(lit(END)))
            .distinct()
        )
        if estimate_lookup_rows(query_terms) <= Limits.of(query_terms).broadcast_rows:
            postings = postings.join(broadcast(query_terms), "term", "left_semi")
    return materialize(postings)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return ``(row, doc_id, n_words)`` for each indexed row."""
    return index.filter(col("term") == END).select(
        "row", "doc_id", col("position").cast("long").alias("n_words")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return ``(phrase, row, doc_id, start, stop, exact)`` for each occurrence of each ``(phrase, terms)``.

    ``phrase`` must be unique. Positions are zero-based word offsets and ``stop`` is exclusive. Each term may be up
    to `slop` words from its expected position relative to the phrase's rarest term, so with a nonzero `slop` one
    word may match a repeated term more than once.

    The posting lists of a phrase's two rarest terms are shifted back by their offsets and intersected. The other,
    more frequent terms are looked up only in the resulting candidate documents.
    """
    phrase_terms = materialize(_rank_terms_by_rarity(index, phrases))
    shifts = when(col("rarity") == 1, array(lit(0))).otherwise(
        sequence(lit(-slop), lit(slop))
    )
    phrase_terms = phrase_terms.withColumn("shift", explode(shifts)).withColumn(
        "distance", col("offset") + col("shift")
    )

    rarest_terms = phrase_terms.filter(col("rarity") <= 2).select(
        "term", "phrase", "distance", least("length", lit(2))
    )
    rarest_terms = rarest_terms.toDF("term", "phrase", "distance", "lists")
    aligned_postings = lookup_join(index, rarest_terms, "term").withColumn(
        "origin", col("position") - col("distance")
    )
    intersection = (
        aligned_postings.groupBy("phrase", "row", "origin", "lists")
        .count()
        .filter(col("count") == col("lists"))
    )
    candidates = materialize(intersection.select("phrase", "row", "origin"))

    expected_postings = lookup_join(candidates, phrase_terms, "phrase").withColumn(
        "position", col("origin") + col("distance")
    )
    postings = lookup_join(
        index, candidates.select("row").distinct(), "row", "left_semi"
    )
    return (
        expected_postings.join(postings, ["row", "position", "term"])
        .groupBy("phrase", "row", "doc_id", "origin", "length")
        .agg(
            count_distinct("offset").alias("found"),
            F.min("position").alias("start"),
            (F.max("position") + 1).alias("stop"),
            (count_if(col("shift") == 0) == col("length")).alias("exact"),
        )
        .filter(col("found") == col("length"))
        .select("phrase", "row", "doc_id", "start", "stop", "exact")
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per phrase term with its ``rarity`` rank (1 is rarest). Drop phrases with an unindexed term."""
    phrase_terms = phrases.select(
        "phrase",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    term_counts = lookup_join(
        phrase_terms, index.filter(col("term") != END).groupBy("term").count(), "term"
    )
    phrase_window = Window.partitionBy("phrase")
    ranked_terms = term_counts.withColumns(
        {
            "rarity": row_number().over(phrase_window.orderBy("count", "offset")),
            "occurring": count("*").over(phrase_window),
        }
    )
    return ranked_terms.filter(col("occurring") == col("length")).drop(
        "count", "occurring"
    )
