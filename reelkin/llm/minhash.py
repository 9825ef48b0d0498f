"""Text shingling, circulant MinHash signatures and LSH banding.

Circulant MinHash (Li and Li, 2022) needs two permutations of the shingle space for a signature of any
length. The first breaks up any structure in the sets. Coordinate k is then the set's minimum under the second,
circularly shifted by k positions. Both permute the 32-bit integers and are computed rather than stored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.llm.batches import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    as_list_array,
    changes,
    iter_chunks,
    mix,
    segment_offsets,
    segment_ids,
    rolling_hashes,
    split_words,
    window_starts,
)

# Sized so that a chunk's shingles stay in the CPU cache while all signature coordinates are computed.
SKETCH_CHUNK_BYTES = 384 << 10
# Odd multipliers, two for each permutation, from the public MurmurHash3 and "lowbias32" mixing functions.
INITIAL_PERMUTATION = (0x85EBCA6B, 0xC2B2AE35)
SHIFTED_PERMUTATION = (0x7FEB352D, 0x846CA68B)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle. A shorter text forms a single shingle.
        percent: minimum Jaccard similarity for two sets to match, as a percentage.
        band_rows: number of signature coordinates per band. More rows give fewer false positive candidates.
        miss_rate: maximum probability that a pair with a similarity of exactly `percent` shares no band.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.percent < 100 and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        """The minimum number of bands needed to satisfy `miss_rate`."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )


def sketch(texts: DataFrame, config: SimilarityConfig, min_words: int = 0) -> DataFrame:
    """Replace the non-null ``text`` column with a sketch of its shingle set, dropping rows under `min_words` words.

    The sketch consists of the set's ``size``, its 128-bit ``digest``, and the ``buckets`` that its bands hash to.
    An empty set has no buckets.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, SKETCH_CHUNK_BYTES):
            words = split_words(chunk["text"])
            shingles, sizes = _shingle_sets(words, config.shingle_words)
            starts = segment_offsets(sizes)[:-1][sizes > 0]
            digests = np.zeros((len(chunk), 2), np.uint64)
            digests[sizes > 0] = np.column_stack(
                [
                    np.add.reduceat(hashes, starts)
                    for hashes in (shingles, mix(shingles))
                ]
            )
            buckets = _band_hashes(
                compute_signatures(shingles, starts, config.bands * config.band_rows),
                config,
            )
            yield (
                chunk.drop_columns("text")
                .append_column("size", pa.array(sizes))
                .append_column("digest", pa.array(digests.view("V16").ravel().tolist()))
                .append_column(
                    "buckets",
                    as_list_array(buckets.ravel(), (sizes > 0) * config.bands),
                )
                .filter(words.lengths >= min_words)
            )

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        sketch_batches,
        f"{passthrough_ddl}, size long, digest binary, buckets array<long>",
    )


def shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Map each ``(node, text)`` to ``(node, shingles)``, with the 64-bit hashes of all its distinct shingles."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, sizes = _shingle_sets(split_words(chunk["text"]), shingle_words)
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "shingles": as_list_array(shingles.view(np.int64), sizes),
                }
            )

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def compute_signatures(
    shingles: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute MinHash signatures of `length` coordinates, one column per non-empty set at the offsets `starts`."""
    permuted = _permute(shingles.astype(np.uint32), INITIAL_PERMUTATION)
    signatures = np.empty((length, len(starts)), np.uint32)
    for shift in range(length):
        signatures[shift] = np.minimum.reduceat(
            _permute(permuted - np.uint32(shift + 1), SHIFTED_PERMUTATION), starts
        )
    return signatures


def _permute(values: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    """Permute 32-bit integers in place. Each of the three steps is invertible."""
    values *= np.uint32(multipliers[0])
    values ^= values >> np.uint32(15)
    values *= np.uint32(multipliers[1])
    return values


def _band_hashes(signatures: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    """Hash each band's index and signature coordinates, returning one row per set."""
    hashes = np.arange(1, config.bands + 1, dtype=np.uint64)[:, None]
    for row in range(config.band_rows):
        hashes = mix(hashes * GOLDEN_GAMMA + signatures[row :: config.band_rows])
    return hashes.view(np.int64).T


def _shingle_sets(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as one flat array, along with the count per text."""
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(
        words.hashes(), np.repeat(np.cumsum(words.lengths), pad_lengths), 0
    )
    starts, counts = window_starts(words.lengths + pad_lengths, width)
    shingles = rolling_hashes(padded, width)[starts]
    bounds = segment_offsets(counts).tolist()
    for segment in map(slice, bounds, bounds[1:]):
        shingles[segment].sort()
    text_ids = segment_ids(counts)
    is_first = changes(shingles) | changes(text_ids)
    return shingles[is_first], np.bincount(text_ids[is_first], minlength=len(counts))
