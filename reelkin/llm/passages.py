"""Passage-level deduplication: remove passages that already occur in an earlier document.

Paragraphs are matched by MinHash LSH, verified by exact Jaccard similarity and grouped into connected
components, so near-duplicates are removed too. Paragraph matching misses passages that begin or end
mid-paragraph, so it is followed by exact matching of long word sequences (`runs`).
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelkin.llm.batches import as_bytes, as_list_array, iter_chunks
from reelkin.llm.frames import (
    SPANS_TYPE,
    document_id,
    let,
    lookup_join,
    total_span_length,
)
from reelkin.llm.linking import cluster_near_duplicates
from reelkin.llm.minhash import SimilarityConfig, sketch
from reelkin.llm.runs import find_duplicate_spans
from reelkin.sources.scratch import discard, materialize

# Paragraphs far outnumber documents, so use fewer, shorter LSH bands: 18 bands of 4 rows.
PARAGRAPH_SIMILARITY = SimilarityConfig(band_rows=4, miss_rate=1e-4)

_SENTENCE_END = r"""[.!?]["')\]]*\s*$"""
_RESULT_COLUMNS = (
    "doc_id",
    "text",
    "changed",
    "removed_words",
    "removed_paragraphs",
    "removed_spans",
)


def deduplicate_passages(
    documents: DataFrame,
    *,
    min_words: int = 50,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove from each row the passages that also occur in a document with a smaller id.

    A duplicate passage is a near-duplicate paragraph of at least `min_words` words, or any exactly matching
    sequence of `min_words` words. A paragraph is one long line or several consecutive short ones. Words are split
    on ASCII whitespace and compared after lowercasing A-Z. The remaining fragments are joined by a newline if the
    removed text contained one, and by a space otherwise.

    Texts are searched in full regardless of length and may end up empty. Null or empty texts and rows with a null
    id are unchanged. Rows that share an id count as one document, and repetition within a document is kept.

    Returns:
        ``doc_id``, the deduplicated ``text``, ``changed``, ``removed_words``, ``removed_paragraphs``,
        ``removed_spans`` (zero-based, half-open word ranges in the original text) and the `carry` columns that
        do not collide with these names. Empty input yields no rows.
    """
    if min_words < 2:
        raise ValueError("a passage needs at least two words")
    passthrough_cols = [name for name in carry if name.lower() not in _RESULT_COLUMNS]
    text = col("text").cast("string")
    # The key distinguishes rows that share an id but have different texts.
    keyed_df = documents.select(
        xxhash64(document_id(), text).alias("key"),
        text.alias("text"),
        struct(document_id(), *passthrough_cols).alias("own"),
    )
    texts = keyed_df.select("key", "own.doc_id", "text").filter(
        col("doc_id").isNotNull() & _may_have_min_words("text", min_words)
    )
    duplicate_paragraphs = _find_duplicate_paragraphs(texts, min_words, similarity)
    spans_to_remove = duplicate_paragraphs.join(
        find_duplicate_spans(texts, min_words), "key", "full"
    )
    annotated_df = lookup_join(keyed_df, spans_to_remove, "key", "left").select(
        "own", "text", "paragraphs", "spans"
    )
    schema = f"{keyed_df.select('own').schema.toDDL()}, text binary, paragraphs {SPANS_TYPE}, spans {SPANS_TYPE}"
    return annotated_df.mapInArrow(_remove_spans_in_batches, schema).select(
        "own.doc_id",
        col("text").cast("string"),
        (size("spans") > 0).alias("changed"),
        total_span_length(col("spans")).alias("removed_words"),
        coalesce(_count_outermost(col("paragraphs")), lit(0))
        .cast("long")
        .alias("removed_paragraphs"),
        col("spans").alias("removed_spans"),
        *(col("own")[name].alias(name) for name in passthrough_cols),
    )


def _may_have_min_words(text_col: str, min_words: int) -> Column:
    return octet_length(text_col) >= 2 * min_words - 1


def _paragraph_spans(lines: Column, min_words: int) -> Column:
    """Return the spans of `lines` that form paragraphs of at least `min_words` words.

    A line of that length is its own paragraph. Shorter lines are merged into blocks delimited by blank lines, and
    consecutive blocks that are still too short are merged again. Hard-wrapped text may have no blank lines, so
    blocks are also split after each line that ends a sentence, and those segments count as well.
    """

    def build_spans(word_counts: Column) -> Column:
        def split_at(starts: Column) -> Column:
            def make_span(start: Column, next_start: Column) -> Column:
                return struct(
                    start.alias("start"),
                    coalesce(next_start, size(word_counts)).alias("stop"),
                )

            return let(
                starts,
                lambda offsets: transform(
                    offsets, lambda start, i: make_span(start, get(offsets, i + 1))
                ),
            )

        def has_min_words(span: Column) -> Column:
            return (
                aggregate(
                    _slice_by_span(word_counts, span), lit(0), lambda acc, x: acc + x
                )
                >= min_words
            )

        def is_block_start(line_idx: Column) -> Column:
            is_short, prev_is_short = (
                word_counts[i].between(1, min_words - 1)
                for i in (line_idx, line_idx - 1)
            )
            return when(line_idx == 0, True).otherwise(~(is_short & prev_is_short))

        def is_segment_start(line_idx: Column) -> Column:
            return is_block_start(line_idx) | get(lines, line_idx - 1).rlike(
                _SENTENCE_END
            )

        def merge_short_blocks(blocks: Column) -> Column:
            def is_paragraph_start(block: Column, i: Column) -> Column:
                return (
                    (i == 0) | has_min_words(block) | has_min_words(get(blocks, i - 1))
                )

            return split_at(F.filter(blocks, is_paragraph_start)["start"])

        line_indices = sequence(lit(0), size(word_counts) - 1)
        blocks = split_at(F.filter(line_indices, is_block_start))
        segments = split_at(F.filter(line_indices, is_segment_start))
        sorted_spans = sort_array(
            F.filter(concat(let(blocks, merge_short_blocks), segments), has_min_words)
        )
        return let(
            sorted_spans,
            lambda spans: F.filter(
                spans, lambda span, i: ~span.eqNullSafe(get(spans, i - 1))
            ),
        )

    return let(
        transform(lines, lambda line: regexp_count(line, lit(r"\S+"))), build_spans
    )


def _slice_by_span(values: Column, span: Column) -> Column:
    return F.slice(values, span["start"] + 1, span["stop"] - span["start"])


def _count_outermost(spans: Column) -> Column:
    """Count the spans that are not contained in another span."""

    def update_count(acc: Column, span: Column) -> Column:
        return when(span["stop"] > acc[1], array(acc[0] + 1, span["stop"])).otherwise(
            acc
        )

    sortable_spans = transform(
        spans, lambda span: struct(span["start"], -span["stop"], span.alias("span"))
    )
    return aggregate(
        sort_array(sortable_spans)["span"], array(lit(0), lit(0)), update_count
    )[0]


def _explode_span_texts(select_spans: Callable[[Column], Column]) -> Column:
    """Explode the structs that `select_spans` returns for the lines of ``text``, adding each ``span``'s ``text``."""

    def extract_span_texts(lines: Column) -> Column:
        def add_text(entry: Column) -> Column:
            return entry.withField(
                "text", array_join(_slice_by_span(lines, entry["span"]), "\n")
            )

        return transform(select_spans(lines), add_text)

    return inline(let(split("text", "\n"), extract_span_texts))


def _find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return materialized ``(key, paragraphs)``: the line spans whose cluster includes an earlier document."""

    def select_paragraphs(lines: Column) -> Column:
        return transform(
            _paragraph_spans(lines, min_words), lambda span: struct(span.alias("span"))
        )

    paragraphs = texts.select("key", "doc_id", _explode_span_texts(select_paragraphs))
    sketches = materialize(
        sketch(paragraphs, similarity, min_words).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    locations = sketches.select("node", "key", "doc_id", "span")

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        requested_spans = lookup_join(locations, nodes, "node", "left_semi")
        requested_spans = requested_spans.groupBy("key").agg(
            collect_list(struct("node", "span")).alias("wanted")
        )
        return (
            lookup_join(texts, requested_spans, "key")
            .select(_explode_span_texts(lambda _: col("wanted")))
            .drop("span")
        )

    clusters = cluster_near_duplicates(sketches, fetch_texts, similarity)
    clusters_with_roots = clusters.union(
        clusters.select("component", "component").distinct()
    )
    cluster_members = materialize(lookup_join(locations, clusters_with_roots, "node"))
    canonical_docs = cluster_members.groupBy("component").agg(
        F.min("doc_id").alias("keeper")
    )
    duplicates = lookup_join(cluster_members, canonical_docs, "component").filter(
        col("doc_id") > col("keeper")
    )
    duplicates_by_key = materialize(
        duplicates.groupBy("key").agg(collect_set("span").alias("paragraphs"))
    )
    discard(sketches)
    return duplicates_by_key


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts, removed_spans = as_bytes(chunk["text"]), [
            np.empty((0, 2), np.int32)
        ] * len(chunk)
        for i, (line_spans, word_spans) in enumerate(
            zip(chunk["paragraphs"].to_pylist(), chunk["spans"].to_pylist())
        ):
            if line_spans or word_spans:
                texts[i], removed_spans[i] = _remove_spans(
                    texts[i], line_spans or [], word_spans or []
                )
        span_structs = pa.StructArray.from_arrays(
            list(np.concatenate(removed_spans).T), ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "own": chunk["own"],
                "text": pa.array(texts, pa.binary()),
                "paragraphs": chunk["paragraphs"],
                "spans": as_list_array(
                    span_structs,
                    np.array([len(row_spans) for row_spans in removed_spans]),
                ),
            }
        )


def _remove_spans(
    text: bytes, line_spans: list[dict[str, int]], word_spans: list[dict[str, int]]
) -> tuple[bytes, np.ndarray]:
    """Remove the given line and word spans. Return the remaining text and all removals as word spans."""
    data = np.frombuffer(text, np.uint8)
    word_starts, word_stops = _mask_to_spans(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    ).T
    line_indices = np.searchsorted(np.flatnonzero(data == ord("\n")), word_starts)
    is_removed = np.zeros(len(word_starts), bool)
    for line_span in line_spans:
        is_removed[
            slice(
                *np.searchsorted(line_indices, [line_span["start"], line_span["stop"]])
            )
        ] = True
    for word_span in word_spans:
        is_removed[word_span["start"] : word_span["stop"]] = True
    removed_spans = _mask_to_spans(is_removed)
    parts, resume_offset = [], 0
    for start, stop in removed_spans:
        cut_offset = word_stops[start - 1] if start else 0
        parts.append(text[resume_offset:cut_offset])
        resume_offset = word_starts[stop] if stop < len(word_starts) else len(text)
        if start and stop < len(word_starts):
            parts.append(b"\n" if b"\n" in text[cut_offset:resume_offset] else b" ")
    return b"".join([*parts, text[resume_offset:]]), removed_spans


def _mask_to_spans(mask: np.ndarray) -> np.ndarray:
    """Return a ``(start, stop)`` row for each run of true values."""
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .astype(np.int32)
        .reshape(-1, 2)
    )
