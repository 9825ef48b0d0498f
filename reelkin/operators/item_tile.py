"""Per-task scoring kernels for `item_blocks`, which partitions the input across tasks."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.operators.tile import (
    CANCELLED,
    SAFETY,
    SMALLEST_POSITIVE,
    STRIP_SIZE,
    compute_top_k_thresholds,
    merge_top_k,
    concat_ranges,
)

# Number of items that share one score upper bound.
GROUP = 64


class _TargetBatch(NamedTuple):
    """A batch of targets with the same number of keys. Each array has one row per target."""

    id: np.ndarray
    floor: np.ndarray
    viewer: np.ndarray
    share: np.ndarray
    slots: np.ndarray
    weights: np.ndarray


def _flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_value_length(column).to_numpy().astype(np.int64),
        pc.list_flatten(column).to_numpy(),
    )


def _group_slices(labels: np.ndarray) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(labels, prepend=-1)), len(labels)]
        )
    )


def _iter_target_batches(
    blocks: Iterable[pa.Table], cells: int
) -> Iterator[_TargetBatch]:
    """Yield target batches of about `cells` cells. Each block must be sorted by descending key count."""
    for block in blocks:
        scalar_cols = [block[name].to_numpy() for name in _TargetBatch._fields[:4]]
        (lengths, slots), (_, weights) = _flatten_lists(block["slots"]), _flatten_lists(
            block["weights"]
        )
        starts = np.append(0, np.cumsum(lengths))
        slots = slots.astype(np.intp)
        for rows in _group_slices(
            lengths.max(initial=0) - lengths + starts[:-1] // cells
        ):
            span = slice(starts[rows.start], starts[rows.stop])
            shape = (-1, lengths[rows.start])
            yield _TargetBatch(
                *(col[rows] for col in scalar_cols),
                slots[span].reshape(shape),
                weights[span].reshape(shape),
            )


def iter_item_blocks(viewers: pa.Table, max_items: int) -> Iterator[pa.Table]:
    """Yield `viewers` with its plays filtered to one item block at a time. All blocks share the viewer vectors."""

    def filter_item_range(
        batch: pa.RecordBatch, first: int, last: int
    ) -> pa.RecordBatch:
        (counts, items), result = _flatten_lists(batch["items"]), batch.select(
            ["id", "slots", "weights"]
        )
        in_range = (first <= items) & (items <= last)
        offsets = (
            np.flatnonzero(in_range)
            .searchsorted(np.append(0, np.cumsum(counts)))
            .astype(np.int32)
        )
        for name in ("items", "plays", "owed"):
            if name in batch.column_names:
                result = result.append_column(
                    name,
                    pa.ListArray.from_arrays(
                        offsets, _flatten_lists(batch[name])[1][in_range]
                    ),
                )
        return result

    item_ids = np.unique(_flatten_lists(viewers["items"])[1])
    for block in np.array_split(item_ids, math.ceil(len(item_ids) / max_items)):
        yield pa.Table.from_batches(
            [
                filter_item_range(batch, block[0], block[-1])
                for batch in viewers.to_batches()
            ]
        )


class _ItemAffinities:
    """Key-item affinities for one item block: the sum of key weight times plays over each item's viewers."""

    def __init__(self, viewers: pa.Table, keys: int):
        counts, items = _flatten_lists(viewers["items"])
        self.items, item_idx = np.unique(items, return_inverse=True)
        self.viewers, viewer_idx = np.unique(
            viewers["id"].to_numpy(), return_inverse=True
        )
        flat_idx = np.repeat(viewer_idx, counts) * len(self.items) + item_idx
        order = np.argsort(flat_idx)
        discount_plays = viewers["owed" if "owed" in viewers.column_names else "plays"]
        self.played = flat_idx[order]
        self.owed = _flatten_lists(discount_plays)[1][order]

        self.keys, self.groups = keys, math.ceil(len(self.items) / GROUP)
        sums = np.zeros((self.groups, GROUP * keys))
        for batch in viewers.to_batches():
            self._add(sums.ravel(), batch)
        # Accumulation is fastest in item-major layout, and scoring in key-major layout.
        for group in sums:
            group[:] = group.reshape(GROUP, keys).T.ravel()
        self.sums = sums.reshape(self.groups, keys, GROUP)

    def _add(self, sums: np.ndarray, viewers: pa.RecordBatch) -> None:
        (counts, items), (_, plays) = _flatten_lists(viewers["items"]), _flatten_lists(
            viewers["plays"]
        )
        (sizes, slots), (_, weights) = _flatten_lists(viewers["slots"]), _flatten_lists(
            viewers["weights"]
        )
        starts = np.repeat(np.cumsum(sizes) - sizes, counts)
        lengths = np.repeat(sizes, counts)
        offsets = self.items.searchsorted(items) * self.keys
        for chunk in _group_slices(np.cumsum(lengths) // STRIP_SIZE):
            cell_idx = concat_ranges(starts[chunk], lengths[chunk])
            flat_idx = np.repeat(offsets[chunk], lengths[chunk]) + slots[cell_idx]
            np.add.at(
                sums,
                flat_idx,
                np.repeat(plays[chunk], lengths[chunk]) * weights[cell_idx],
            )

    def scores(
        self,
        targets: _TargetBatch,
        candidate_mask: np.ndarray,
        item_thresholds: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(target, item, score)`` for scores that meet the threshold in the groups set in `candidate_mask`.

        Uses `item_thresholds` if given, otherwise each target's own threshold.
        """
        pairs = np.nonzero(candidate_mask)
        step = max(1, STRIP_SIZE // (GROUP * targets.slots.shape[1]))
        for start in range(0, len(pairs[0]), step):
            target, group = (indices[start : start + step] for indices in pairs)
            affinities = self.sums.reshape(-1, GROUP).take(
                group[:, None] * self.keys + targets.slots[target], axis=0
            )
            sums = (targets.weights[target, None] @ affinities)[:, 0]
            thresholds = (
                targets.floor[target, None]
                if item_thresholds is None
                else item_thresholds[group]
            )
            passing = np.nonzero(sums >= thresholds)
            thresholds = np.broadcast_to(thresholds, sums.shape)[passing]
            sums = sums[passing]
            target = target[passing[0]]
            item_idx = group[passing[0]] * GROUP + passing[1]
            net_scores = sums - self._discounts(
                targets.viewer[target], targets.share[target], item_idx
            )
            mask = (net_scores > CANCELLED * sums) & (net_scores >= thresholds)
            yield targets.id[target[mask]], self.items[item_idx[mask]], net_scores[mask]

    def _discounts(
        self, viewers: np.ndarray, shares: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        viewer_idx = self.viewers[:-1].searchsorted(viewers)
        flat_idx = viewer_idx * len(self.items) + item_idx
        play_idx = self.played[:-1].searchsorted(flat_idx)
        is_played = (self.viewers[viewer_idx] == viewers) & (
            self.played[play_idx] == flat_idx
        )
        return np.where(is_played, shares * self.owed[play_idx], 0.0)


def partial_affinities(viewers: pa.Table, keys: int) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, slots, weights)`` with these viewers' contribution to each item's affinities."""
    affinities = _ItemAffinities(viewers, keys)
    for group, sums in enumerate(affinities.sums):
        ids, (item, slot) = affinities.items[
            group * GROUP : (group + 1) * GROUP
        ], np.nonzero(sums.T)
        offsets = item.searchsorted(np.arange(len(ids) + 1)).astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (slot.astype(np.int32), sums[slot, item])
        )
        yield pa.record_batch([ids, *lists], names=["id", "slots", "weights"])


def sum_affinities(partials: Iterable[pa.RecordBatch], keys: int) -> pa.RecordBatch:
    """Sum all `partial_affinities` of one item into ``(id, slot, weight)`` rows."""
    sums = np.zeros(keys)
    for batch in filter(len, partials):
        item = batch["id"][0].as_py()
        np.add.at(
            sums, _flatten_lists(batch["slots"])[1], _flatten_lists(batch["weights"])[1]
        )
    slots = np.flatnonzero(sums)
    return pa.record_batch(
        {"id": np.full(len(slots), item), "slot": slots, "weight": sums[slots]}
    )


def _bounds(targets: _TargetBatch, maxima: np.ndarray) -> np.ndarray:
    """Return a score upper bound for each target and item group, given each key's per-group `maxima`."""
    return (targets.weights[:, None] @ maxima.take(targets.slots, axis=0))[:, 0] * (
        1 + SAFETY
    )


def _prune_targets(targets: pa.Table, maxima: np.ndarray) -> pa.Table:
    """Drop targets whose threshold no item can meet, given each key's maximum affinity."""
    (lengths, slots), (_, weights) = _flatten_lists(targets["slots"]), _flatten_lists(
        targets["weights"]
    )
    bounds = np.add.reduceat(weights * maxima.take(slots), np.cumsum(lengths) - lengths)
    return targets.filter(bounds * (1 + SAFETY) >= targets["floor"].to_numpy())


def all_items(
    viewers: pa.Table, blocks: Iterable[pa.Table], keys: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(a, b, dot)`` for every item in the block that meets a target's threshold."""
    affinities = _ItemAffinities(viewers, keys)
    for targets in _iter_target_batches(
        blocks, max(1, STRIP_SIZE // (2 * affinities.groups))
    ):
        for target, item, score in affinities.scores(
            targets, np.ones((len(targets.id), affinities.groups), bool)
        ):
            yield pa.record_batch({"a": target, "b": item, "dot": score})


def best_items(
    viewers: pa.Table, blocks: Iterable[pa.Table], keys: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(a, b, dot)`` for each target's top `k` items in the block that meet its threshold."""
    affinities = _ItemAffinities(viewers, keys)
    maxima = np.ascontiguousarray(affinities.sums.max(axis=2).T)
    key_maxima = maxima.max(axis=1)
    pruned_blocks = (
        _prune_targets(block, key_maxima) for block in blocks if len(block)
    )
    for targets in _iter_target_batches(
        filter(len, pruned_blocks), max(1, STRIP_SIZE // (2 * affinities.groups))
    ):
        candidates = [
            merge_top_k([pa.record_batch({"a": target, "b": item, "dot": score})], k)
            for target, item, score in affinities.scores(
                targets, _bounds(targets, maxima) >= targets.floor[:, None]
            )
            if len(score)
        ]
        if candidates:
            yield merge_top_k(candidates, k)


def top_items_in_partition(
    part: Iterable[pa.Table],
    target_blocks: Iterable[pa.Table],
    keys: int,
    k: int,
    max_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Run `best_items` on every item block in a partition.

    Buffered top-k results raise the thresholds for later blocks and are flushed once they exceed `max_rows`.
    """

    def update_thresholds(block: pa.Table, top_k: pa.RecordBatch) -> pa.Table:
        thresholds = np.maximum(
            block["floor"].to_numpy(),
            compute_top_k_thresholds(top_k, block["id"].to_numpy(), k),
        )
        return block.drop_columns("floor").append_column("floor", [thresholds])

    target_blocks, buffer = list(target_blocks), []
    for viewers in part:
        buffered_rows = sum(map(len, buffer))
        for batch in best_items(viewers, target_blocks, keys, k):
            buffer.append(batch)
            if (buffered_rows := buffered_rows + len(batch)) > max_rows:
                yield merge_top_k(buffer, k)
                buffer, buffered_rows = [], 0
        if buffer:
            buffer = [merge_top_k(buffer, k)]
            target_blocks = [
                update_thresholds(block, buffer[0]) for block in target_blocks
            ]
    yield from buffer


def best_targets(
    viewers: pa.Table, blocks: Iterable[pa.Table], keys: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(a, b, dot)`` for each item's top `k` targets. The running top-k sets thresholds for later targets."""
    affinities = _ItemAffinities(viewers, keys)
    thresholds = np.full((affinities.groups, GROUP), SMALLEST_POSITIVE)
    # Affinities are normalized by their item's threshold. A group is fully scanned until all its items have one.
    maxima = np.zeros((keys, affinities.groups))
    unbounded = np.ones(affinities.groups, bool)
    thresholds.ravel()[len(affinities.items) :] = math.inf
    candidates, pending_rows = [], 0
    for targets in _iter_target_batches(
        blocks, max(1, STRIP_SIZE // (2 * affinities.groups))
    ):
        for target, item, score in affinities.scores(
            targets, unbounded | (_bounds(targets, maxima) >= 1), thresholds
        ):
            candidates.append(pa.record_batch({"a": item, "b": target, "dot": score}))
            pending_rows += len(score)
            if pending_rows > 4 * k * len(affinities.items):
                candidates = [merge_top_k(candidates, k)]
                pending_rows = 0
                thresholds.ravel()[: len(affinities.items)] = compute_top_k_thresholds(
                    candidates[0], affinities.items, k
                )
                unbounded = (thresholds == SMALLEST_POSITIVE).any(axis=1)
                for group in np.flatnonzero(~unbounded):
                    maxima[:, group] = (affinities.sums[group] / thresholds[group]).max(
                        axis=1
                    )
    if candidates:
        yield merge_top_k(candidates, k)
