"""Per-task kernels for sparse matrix multiplication. `products` partitions the input across tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.functions.scores import DECIMALS

# Roles of a task's input rows: left entries, right entries, pair discounts, or score thresholds of left vectors.
LEFT, RIGHT, DISCOUNT, FLOOR = 0, 1, 2, 3
# A dot product that a discount reduces below this fraction of its original value is treated as zero.
CANCELLED = 1e-12
# Relative margin subtracted from thresholds, well above the rounding error of double-precision sums.
SAFETY = 1e-9
SMALLEST_POSITIVE = 5e-324

STRIP_SIZE = (
    1 << 18
)  # sums and terms processed per strip, sized to fit in the CPU cache
MATRIX_SIZE = (
    1 << 23
)  # maximum number of values in the dense matrix of the most frequent keys
SPARSE_COST = 24  # approximate cost of one indexed sparse term, relative to scanning one dense value


@dataclass(frozen=True)
class PairFilter:
    """Criteria for which positive dot products to return.

    Attributes:
        top: keep only the top k per left vector, breaking ties by the smaller right id.
        at_least: minimum dot product, inclusive.
        pairs: for self-joins, ``distinct`` excludes self-pairs, and ``ascending`` returns
            each pair once, with the smaller id on the left.
    """

    top: int | None = None
    at_least: float = SMALLEST_POSITIVE
    pairs: Literal["all", "distinct", "ascending"] = "all"

    def __post_init__(self):
        if self.at_least <= 0:
            raise ValueError("at_least must be positive")
        if self.top is not None and self.top < 1:
            raise ValueError("top must be positive")


class _Tile:
    """One task's entries, with ids and keys reindexed from 0.

    Left entries are grouped by vector and right entries by key. The pair of left vector `a` and
    right vector `b` has the flat index ``a * width + b``.
    """

    def __init__(self, table: pa.Table):
        left, right, discounts = (
            table.filter(pc.field("role") == role) for role in (LEFT, RIGHT, DISCOUNT)
        )
        # A task may contain many small tiles, so join segments on both tile and key.
        indexed = [
            side.select(["tile", "key"]).append_column(
                name, pa.array(np.arange(len(side)))
            )
            for side, name in ((left, "left"), (right, "right"))
        ]
        joined = indexed[0].join(
            indexed[1], ["tile", "key"], join_type="inner", use_threads=False
        )

        self.lengths, b_ids, self.b_weight = _unpack_segments(right)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.b_ids, self.b = _factorize(b_ids)
        self.width = len(self.b_ids)

        lengths, a_ids, a_weight = _unpack_segments(left.take(joined["left"]))
        self.a_ids, a = _factorize(a_ids)
        order = np.argsort(a)
        self.a, self.a_weight = a[order], a_weight[order]
        self.segment = np.repeat(joined["right"].to_numpy(), lengths)[order]

        self.dense = (
            0
            < len(self.a_ids) * self.width
            <= SPARSE_COST * self.lengths[self.segment].sum()
        )
        if self.dense:
            self._densify()
        self._index_discounts(discounts)

    def _densify(self) -> None:
        """Move the longest right segments from the sparse lists into the rows of a dense matrix."""
        longest = np.argsort(-self.lengths)[: MATRIX_SIZE // self.width]
        longest = longest[self.lengths[longest] * SPARSE_COST >= self.width]
        rows = np.arange(len(longest))
        entry_indices = concat_ranges(self.starts[longest], self.lengths[longest])
        self.matrix = np.zeros((len(longest), self.width))
        self.matrix[np.repeat(rows, self.lengths[longest]), self.b[entry_indices]] = (
            self.b_weight[entry_indices]
        )
        self.matrix_row = np.full(len(self.lengths), -1)
        self.matrix_row[longest] = rows
        self.lengths[longest] = 0

    def _index_discounts(self, discounts: pa.Table) -> None:
        lengths, b_ids, amounts = _unpack_segments(discounts)
        a_ids = np.repeat(discounts["key"].to_numpy(), lengths)
        in_tile = np.isin(a_ids, self.a_ids) & np.isin(b_ids, self.b_ids)
        flat_indices = self.a_ids.searchsorted(
            a_ids[in_tile]
        ) * self.width + self.b_ids.searchsorted(b_ids[in_tile])
        order = np.argsort(flat_indices)
        self.discounted, self.discounts = flat_indices[order], amounts[in_tile][order]

    def strips(self) -> Iterator[tuple[int, int]]:
        """Split the left vectors into strips: ``[first, end)`` ranges that are processed together."""
        cost = np.bincount(self.a, self.lengths[self.segment]) + (
            self.width if self.dense else 0
        )
        strip_ids = (np.cumsum(cost) - cost) // STRIP_SIZE
        return pairwise([*np.flatnonzero(np.diff(strip_ids, prepend=-1)), len(cost)])

    def dots(
        self, first: int, end: int, keep: PairFilter
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute ``(a, b, dot)`` for one strip, sorted by id. Returns a superset of the pairs matching `keep`."""
        entry_slice = slice(*self.a.searchsorted([first, end]))
        a = self.a[entry_slice] - first
        segment = self.segment[entry_slice]
        weights = self.a_weight[entry_slice]
        lengths = self.lengths[segment]
        right_indices = concat_ranges(self.starts[segment], lengths)
        flat_indices = np.repeat(a * self.width, lengths) + self.b[right_indices]
        terms = np.repeat(weights, lengths) * self.b_weight[right_indices]
        discount_slice = slice(
            *self.discounted.searchsorted([first * self.width, end * self.width])
        )
        discount_indices = self.discounted[discount_slice] - first * self.width

        if self.dense:
            scores = self._matrix_sums(
                end - first, a, self.matrix_row[segment], weights
            )
            sums = scores.ravel()
            np.add.at(sums, flat_indices, terms)
            _subtract_with_tolerance(
                sums, discount_indices, self.discounts[discount_slice]
            )
            flat_indices = np.flatnonzero(
                scores >= compute_row_thresholds(scores, keep)
            )
            sums = sums[flat_indices]
        else:
            flat_indices, inverse = np.unique(
                np.append(discount_indices, flat_indices), return_inverse=True
            )
            sums = np.zeros(len(flat_indices))
            np.add.at(sums, inverse[len(discount_indices) :], terms)
            _subtract_with_tolerance(
                sums, inverse[: len(discount_indices)], self.discounts[discount_slice]
            )
            flat_indices = flat_indices[sums >= keep.at_least]
            sums = sums[sums >= keep.at_least]
        rows, columns = np.divmod(flat_indices, self.width)
        return self.a_ids[first + rows], self.b_ids[columns], sums

    def _matrix_sums(
        self, height: int, a: np.ndarray, rows: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        a, rows, weights = a[rows >= 0], rows[rows >= 0], weights[rows >= 0]
        scores = np.empty((height, self.width))
        for sums, (start, stop) in zip(
            scores, pairwise(a.searchsorted(np.arange(height + 1)))
        ):
            np.dot(weights[start:stop], self.matrix[rows[start:stop]], out=sums)
        return scores


def _unpack_segments(segments: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment lengths and the flattened ids and weights."""
    ids, weights = (
        pc.list_flatten(segments[name]).to_numpy() for name in ("ids", "weights")
    )
    return (
        pc.list_value_length(segments["ids"]).to_numpy().astype(np.int64),
        ids,
        weights,
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the index of each input value among them."""
    encoded = pa.array(values).dictionary_encode()
    uniques, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, inverse[encoded.indices.to_numpy()]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _subtract_with_tolerance(
    sums: np.ndarray, indices: np.ndarray, amounts: np.ndarray
) -> None:
    residuals = sums[indices] - amounts
    sums[indices] = np.where(residuals > CANCELLED * sums[indices], residuals, 0.0)


def compute_row_thresholds(scores: np.ndarray, keep: PairFilter) -> np.ndarray | float:
    """Compute a per-row lower bound on the scores matching `keep`, using the maxima of column groups."""
    if keep.top is None or keep.pairs == "ascending" or keep.top >= scores.shape[1]:
        return keep.at_least
    num_groups = min(scores.shape[1], 16 * keep.top)
    maxima = (
        scores[:, scores.shape[1] % num_groups :]
        .reshape(len(scores), -1, num_groups)
        .max(axis=1)
    )
    # Use rank k + 1, because one of the maxima may come from a self-pair.
    return np.maximum(
        keep.at_least, np.sort(maxima)[:, [-keep.top - 1]] - 10.0**-DECIMALS
    )


def filter_pairs(
    a: np.ndarray, b: np.ndarray, dots: np.ndarray, keep: PairFilter
) -> pa.RecordBatch:
    """Apply the ``pairs`` and ``top`` filters. The input must be sorted by `a`, then `b`."""
    if keep.pairs != "all":
        selected = a < b if keep.pairs == "ascending" else a != b
        a = a[selected]
        b = b[selected]
        dots = dots[selected]
    if keep.top is not None:
        order = np.lexsort((-np.floor(dots * 10.0**DECIMALS + 0.5), a))
        selected = order[np.arange(len(a)) - a.searchsorted(a) < keep.top]
        a = a[selected]
        b = b[selected]
        dots = dots[selected]
    return pa.record_batch({"a": a, "b": b, "dot": dots})


def merge_top_k(lists: list[pa.RecordBatch], top: int) -> pa.RecordBatch:
    """Merge batches of ``(a, b, dot)`` into the `top` pairs per `a`, sorted by `a`, then by descending score.

    Input pairs must be distinct but may be in any order.
    """
    a, b, dots = (column.to_numpy() for column in pa.Table.from_batches(lists).columns)
    order = np.lexsort((b, -np.floor(dots * 10.0**DECIMALS + 0.5), a))
    selected = order[np.arange(len(a)) - a[order].searchsorted(a[order]) < top]
    return pa.record_batch({"a": a[selected], "b": b[selected], "dot": dots[selected]})


def as_segments(cells: pa.Table) -> pa.Table:
    """Group a block's ``(role, key, id, weight)`` entries into segments (posting lists), one per role and key."""
    cells = cells.select(["role", "key", "id", "weight"]).combine_chunks()
    segments = cells.group_by(["role", "key"], use_threads=False).aggregate(
        [("id", "list"), ("weight", "list")]
    )
    return segments.rename_columns({"id_list": "ids", "weight_list": "weights"})


def compute_top_k_thresholds(
    lists: pa.RecordBatch, ids: np.ndarray, top: int
) -> np.ndarray:
    """Return, for each id, the score a new pair must reach to enter its top k. `lists` comes from `merge_top_k`."""
    a = lists["a"].to_numpy()
    thresholds = np.zeros(len(ids))
    ends = a.searchsorted(ids, "right")
    is_full = ends - a.searchsorted(ids) == top
    thresholds[is_full] = (
        lists["dot"].to_numpy()[ends[is_full] - 1] * (1 - SAFETY) - 10.0**-DECIMALS
    )
    return np.maximum(thresholds, SMALLEST_POSITIVE)


def with_thresholds(
    left: pa.Table, right_subset: pa.Table, keep: PairFilter
) -> pa.Table:
    """Append a row of top-k thresholds to a left block, computed from a subset of the right entries.

    A partial dot product never exceeds the full one, so the k-th largest partial score is a valid lower bound.
    """
    if not (
        partial_dots := list(
            compute_band_dot_products(left, [right_subset.cast(left.schema)], keep)
        )
    ):
        return left
    top_pairs = merge_top_k(partial_dots, keep.top)
    ids = np.unique(top_pairs["a"].to_numpy())
    threshold_row = {
        "role": [FLOOR],
        "key": [0],
        "ids": [ids],
        "weights": [compute_top_k_thresholds(top_pairs, ids, keep.top)],
    }
    return pa.concat_tables([left, pa.table(threshold_row, schema=left.schema)])


def _extract_thresholds(left: pa.Table, ids: np.ndarray) -> np.ndarray:
    _, threshold_ids, values = _unpack_segments(left.filter(pc.field("role") == FLOOR))
    thresholds = np.zeros(len(ids))
    mask = np.isin(threshold_ids, ids)
    thresholds[ids.searchsorted(threshold_ids[mask])] = values[mask]
    return thresholds


def compute_band_dot_products(
    left: pa.Table, right_blocks: Iterable[pa.Table], keep: PairFilter
) -> Iterator[pa.RecordBatch]:
    """Multiply a left block by several right blocks and yield the ``(a, b, dot)`` rows matching `keep`.

    All blocks must be in the format returned by `as_segments`.
    """
    top_batches = []
    for right in right_blocks:
        segments = pa.concat_tables([left, right])
        tile = _Tile(segments.append_column("tile", [np.zeros(len(segments), np.int8)]))
        thresholds = _extract_thresholds(left, tile.a_ids)
        if top_batches:
            thresholds = np.maximum(
                thresholds,
                compute_top_k_thresholds(top_batches[0], tile.a_ids, keep.top),
            )
        for first, end in tile.strips():
            a, b, dots = tile.dots(first, end, keep)
            if keep.top is None:
                yield filter_pairs(a, b, dots, keep)
            else:
                mask = dots >= thresholds[tile.a_ids.searchsorted(a)]
                top_batches.append(filter_pairs(a[mask], b[mask], dots[mask], keep))
        # Free this tile before building the next one to limit peak memory.
        del tile
        if top_batches:
            top_batches = [merge_top_k(top_batches, keep.top)]
    if top_batches:
        yield from pa.Table.from_batches(top_batches).to_batches(STRIP_SIZE)


def compute_tile_dot_products(
    batches: Iterable[pa.RecordBatch], keep: PairFilter
) -> Iterator[pa.RecordBatch]:
    """Yield a task's ``(a, b, dot)`` rows matching `keep`, one batch per strip."""
    tile = _Tile(pa.Table.from_batches(batches))
    for first, end in tile.strips():
        yield filter_pairs(*tile.dots(first, end, keep), keep)
