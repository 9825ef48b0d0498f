"""Size-balanced sharding by sample-based range partitioning. Uses DataFrame functions only.

Records are ordered by a hash of their key. A size-weighted sample gives quantile splitters, the ranges
between them are measured exactly, and oversized ranges are resampled and split again. Each range then runs as
one task with a known global offset, so its records can be numbered without a global sort.
"""

import math
from collections import Counter
from itertools import accumulate, count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from reelkin.limits import Limits, parallelism
from reelkin.llm.frames import nested_literal
from reelkin.sources.scratch import materialize

SAMPLES_PER_RANGE = 16
# Caps the size of the sample and the splitter table. Larger inputs get larger ranges, whose sorts spill to disk.
MAX_RANGES = 20_000
# Records with the same key stay in one shard as long as they take up at most this fraction of it.
WHOLE_GROUP_SHARE = 0.02

_LOWEST = -(2**63)
_PLACE = ("key", "tie", "serial")
SortKey = tuple[int, int, int]


def assign_shards(
    records: DataFrame, n_shards: int, *, size: Column, key: Column, tie: Column
) -> DataFrame:
    """Assign each record a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    A shard's size differs from the mean by at most the largest record or `WHOLE_GROUP_SHARE` of the mean,
    whichever is greater. Records with the same `key` are adjacent and share a shard unless they exceed that
    bound or the capacity of one task. `tie` is the tiebreaker that orders them.

    Null keys form one group, and a size that is null or below 1 counts as 1. Duplicate rows each get a slot.
    Shards may be empty if there are few records or one record is larger than a shard. Existing ``shard`` and
    ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = materialize(
        records.select(
            struct("*").alias("record"),
            greatest(size.cast("long"), lit(1)).alias("size"),
            xxhash64(key).alias("key"),
            xxhash64(tie).alias("tie"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    n_rows, total_size, max_size = (
        value or 1
        for value in keyed_df.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    )

    # Add the mean size to each record's load so that many tiny records cannot overload a range either.
    weighted_df = keyed_df.withColumn("load", col("size") + total_size / n_rows)
    n_ranges = min(
        max(
            n_shards,
            parallelism(keyed_df),
            math.ceil(n_rows / Limits.of(keyed_df).task_rows),
        ),
        MAX_RANGES,
    )
    splitters, range_stats = _find_splitters(
        weighted_df,
        quota=2 * max(total_size / n_ranges, max_size + total_size / n_rows),
    )

    max_group_bytes = max(max_size, WHOLE_GROUP_SHARE * total_size / n_shards)
    relative_offset = (
        _midpoint_offset(splitters, range_stats, max_group_bytes) / total_size
    )
    sharded_df = (
        weighted_df.withColumn("range", _range_index(splitters))
        .repartitionById(len(splitters) + 1, "range")
        .select(
            "record",
            least(floor(relative_offset * n_shards), lit(n_shards - 1))
            .cast("int")
            .alias("shard"),
            (
                _range_offset(range_stats, "rows") + row_number().over(_range_window())
            ).alias("number"),
        )
    )
    shard_starts = dict(sharded_df.groupBy("shard").agg(F.min("number")).collect())
    shard_start = nested_literal(
        [shard_starts.get(shard) for shard in range(n_shards)], "array<long>"
    )[col("shard")]
    passthrough_cols = [
        col("record")[name].alias(name)
        for name in records.drop("shard", "slot").columns
    ]
    return sharded_df.select(
        *passthrough_cols, "shard", (col("number") - shard_start).alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Each range writes its own files of consecutive slots, so a whole shard need not pass through a single task.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_splitters(
    weighted_df: DataFrame, quota: float
) -> tuple[list[SortKey], dict[int, Row]]:
    """Return splitters that keep each range's load within twice the `quota`, along with per-range statistics."""
    splitters: list[SortKey] = []
    load_per_sample = quota / SAMPLES_PER_RANGE
    for iteration in count():
        bucketed_df = weighted_df.withColumn("range", _range_index(splitters))
        agg_exprs = [
            F.count("*").alias("rows"),
            F.sum("size").alias("bytes"),
            F.sum("load").alias("load"),
        ]
        range_stats = {
            row["range"]: row
            for row in bucketed_df.groupBy("range").agg(*agg_exprs).collect()
        }
        oversized_ranges = [
            range_id for range_id, row in range_stats.items() if row["load"] > 2 * quota
        ]
        if not oversized_ranges:
            return splitters, range_stats
        uniform = shiftrightunsigned(xxhash64(*_PLACE, lit(iteration)), 11) / 2.0**53
        sampled_df = bucketed_df.filter(
            col("range").isin(oversized_ranges)
            & (uniform * load_per_sample < col("load"))
        )
        sample = sorted(
            sampled_df.select(
                "range", *_PLACE, greatest("load", lit(load_per_sample))
            ).collect()
        )
        for _, range_sample in groupby(sample, lambda row: row["range"]):
            splitters += _quantile_splitters(list(range_sample), quota)
        splitters.sort()


def _quantile_splitters(sample: list[Row], quota: float) -> list[SortKey]:
    """Split a sorted sample after each `quota` of weight. A key is split only if its own weight exceeds the quota."""
    key_weights = Counter()
    for _, key, _, _, weight in sample:
        key_weights[key] += weight
    splitters = []
    range_weight = 0.0
    previous_key = None
    for _, key, tie, serial, weight in sample:
        if range_weight >= quota and (key != previous_key or key_weights[key] > quota):
            splitters.append(
                (key, tie, serial) if key == previous_key else (key, _LOWEST, _LOWEST)
            )
            range_weight = 0.0
        range_weight += weight
        previous_key = key
    return splitters


def _range_index(splitters: list[SortKey]) -> Column:
    """Count the splitters at or below a record's sort key, using binary search."""
    fields = ", ".join(f"{name}: long" for name in _PLACE)
    splitter_array = nested_literal(
        [dict(zip(_PLACE, splitter)) for splitter in splitters],
        f"array<struct<{fields}>>",
    )
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "array<int>"
    )

    def advance(idx: Column, step: Column) -> Column:
        return when(
            get(splitter_array, idx + step - 1) <= struct(*_PLACE), idx + step
        ).otherwise(idx)

    return aggregate(steps, lit(0), advance)


def _range_window() -> Window:
    return (
        Window.partitionBy("range")
        .orderBy(*_PLACE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _range_offset(measured: dict[int, Row], metric: str) -> Column:
    """Return the sum of `metric` over all ranges preceding a record's range."""
    range_totals = [
        measured[i][metric] if i in measured else 0
        for i in range(max(measured, default=0))
    ]
    return nested_literal(list(accumulate(range_totals, initial=0)), "array<long>")[
        col("range")
    ]


def _midpoint_offset(
    splitters: list[SortKey], measured: dict[int, Row], max_group_bytes: float
) -> Column:
    """Return the global byte offset of a record's midpoint, or of its key group's midpoint if the group is not split."""
    key_window = Window.partitionBy("range").orderBy("key")
    group_bytes = F.sum("size").over(
        key_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    split_keys = sorted({key for key, _, serial in splitters if serial != _LOWEST})
    keep_together = (group_bytes <= max_group_bytes) & ~col("key").isin(split_keys)
    group_midpoint = F.sum("size").over(key_window) - group_bytes / 2
    record_midpoint = F.sum("size").over(_range_window()) - col("size") / 2
    return _range_offset(measured, "bytes") + when(
        keep_together, group_midpoint
    ).otherwise(record_midpoint)
