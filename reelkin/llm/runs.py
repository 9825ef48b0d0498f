"""Find every word window (n-gram) that also occurs in an earlier document, without shuffling all windows.

A window's anchor is the minimum hash of the half-length windows inside it, as in winnowing (Schleimer,
Wilkerson and Aiken, 2003). Equal windows have equal anchors, and consecutive windows usually share one, so a
document reduces to a few segments. Only segments that share an anchor but differ in content are expanded
into individual windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from reelkin.llm.batches import (
    changes,
    iter_chunks,
    segment_offsets,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    split_words,
    window_starts,
)
from reelkin.llm.frames import find_duplicate_keys, lookup_join, merge_spans
from reelkin.sources.scratch import discard, materialize


def find_duplicate_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return materialized ``(key, spans)`` covering the `window_size`-word windows also found under a smaller ``doc_id``.

    `texts` must have non-null ``key``, ``doc_id`` and ``text`` columns, with one ``key`` per distinct row.
    """
    segments = materialize(_anchor_segments(texts, window_size))
    candidate_segments = materialize(_filter_shared_anchors(segments))
    discard(segments)

    flagged_segments = _flag_duplicates(candidate_segments)
    windows = materialize(
        _expand_windows(
            texts,
            _filter_shared_anchors(flagged_segments.filter(~col("is_repeat"))),
            window_size,
        )
    )
    duplicate_segments = flagged_segments.filter("is_repeat").select(
        "key", "start", col("start") + col("windows") + (window_size - 1)
    )
    duplicate_windows = (
        _flag_duplicates(windows)
        .filter("is_repeat")
        .select("key", "start", col("start") + window_size)
    )
    spans = materialize(
        merge_spans(
            duplicate_segments.union(duplicate_windows).toDF("key", "start", "stop"),
            "key",
        )
    )
    discard(candidate_segments)
    discard(windows)
    return spans


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    shared_anchors = find_duplicate_keys(segments, "anchor", "doc_id").select("anchor")
    return lookup_join(segments, shared_anchors, "anchor", "left_semi")


def _flag_duplicates(df: DataFrame) -> DataFrame:
    """Set ``is_repeat`` on the rows whose ``content`` also occurs with a smaller ``doc_id``."""
    joined_df = lookup_join(
        df, find_duplicate_keys(df, "content", "doc_id"), "content", "left"
    )
    return joined_df.withColumn(
        "is_repeat", col("first").isNotNull() & (col("doc_id") > col("first"))
    ).drop("first")


def _anchor_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per run of windows sharing an ``anchor``, with its ``start``, ``windows`` count and ``content`` hash."""
    anchor_size = window_size // 2 + 1

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            hashes, (starts, window_counts) = words.hashes(), window_starts(
                words.lengths, window_size
            )
            anchors = _rolling_minima(
                rolling_hashes(hashes, anchor_size), window_size - anchor_size + 1
            )[starts]
            row_indices = segment_ids(window_counts)
            segment_starts = np.flatnonzero(changes(anchors) | changes(row_indices))
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(row_indices[segment_starts]),
                    "doc_id": chunk["doc_id"].take(row_indices[segment_starts]),
                    "start": (
                        starts[segment_starts]
                        - segment_offsets(words.lengths)[row_indices[segment_starts]]
                    ).astype(np.int32),
                    "windows": np.diff(segment_starts, append=len(starts)).astype(
                        np.int32
                    ),
                    "anchor": anchors[segment_starts].view(np.int64),
                    "content": np.add.reduceat(
                        rolling_hashes(hashes, window_size)[starts], segment_starts
                    ).view(np.int64),
                }
            )

    return texts.mapInArrow(
        extract_segments,
        "key long, doc_id long, start int, windows int, anchor long, content long",
    )


def _expand_windows(
    texts: DataFrame, segments: DataFrame, window_size: int
) -> DataFrame:
    """Expand `segments` into one row per window, with its ``start`` and ``content`` hash."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            chunk_segments = chunk["wanted"].flatten()
            window_counts = chunk_segments.field("windows").to_numpy()
            starts = concat_ranges(
                chunk_segments.field("start").to_numpy(), window_counts
            )
            row_indices = np.repeat(
                pc.list_parent_indices(chunk["wanted"]).to_numpy(), window_counts
            )
            content_hashes = rolling_hashes(words.hashes(), window_size)[
                segment_offsets(words.lengths)[row_indices] + starts
            ]
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(row_indices),
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "start": starts.astype(np.int32),
                    "content": content_hashes.view(np.int64),
                }
            )

    segments_by_key = segments.groupBy("key").agg(
        collect_set(struct("start", "windows")).alias("wanted")
    )
    candidate_texts = lookup_join(texts, segments_by_key, "key")
    return candidate_texts.mapInArrow(
        extract_windows, "key long, doc_id long, start int, content long"
    )


def _rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
