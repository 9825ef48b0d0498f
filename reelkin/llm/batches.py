"""NumPy helpers for processing text inside a task: bounded chunking, word splitting and 64-bit n-gram hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    *,
    max_rows: int = 10_000,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most `max_rows` rows and `max_bytes` in `column`. An oversized row gets its own slice."""
    for batch in batches:
        offsets = segment_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain all allocated memory.
        pa.default_memory_pool().release_unused()


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - segment_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first value and every value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def as_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(segment_offsets(lengths).astype(np.int32), values)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Invalid UTF-8, which Spark allows, becomes the replacement character."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def string_hashes(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive `hashes` by repeatedly doubling the window width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes


def window_starts(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of sliding windows that fit within one segment, and the window count per segment."""
    counts = np.maximum(lengths - width + 1, 0)
    return concat_ranges(segment_offsets(lengths)[:-1], counts), counts


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `codes` index into `vocabulary`, and `lengths` holds the word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        return string_hashes(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, *, fold_case: bool = True) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace, lowercasing ASCII letters by default."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts) if fold_case else texts
    )
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)
