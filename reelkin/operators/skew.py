"""Data skew mitigation: broadcast and salted joins, and round-robin assignment of groups to partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
)

from reelkin.functions.hashing import SEED, hash_shard
from reelkin.limits import Limits, are_small, estimated_bytes
from reelkin.sources.scratch import materialize, row_count

# Maximum number of hot keys to broadcast. Any key beyond this limit has under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
# Hot key detection samples about this many rows from a key large enough to fill one task.
SAMPLED_ROWS_PER_TASK = 500
# Materialized rows wider than this count as multiple rows against the broadcast limit.
NARROW_ROW_BYTES = 64
MAX_PARTITIONS = 200_000


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join `facts`, whose keys may be heavily skewed, to `lookup`, which has few rows per key.

    If both tables are small, Spark chooses the strategy. Otherwise the lookup is broadcast if it fits the
    broadcast limit, and a salted shuffle join is used if not. Adaptive query execution alone does not split a
    hot key when one side comes directly from an aggregation, as lookups usually do.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        lookup_rows: a guaranteed upper bound on the lookup's size. If omitted, the lookup is materialized and counted.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    limits = Limits.of(facts)
    if lookup_rows is None:
        if are_small(facts, lookup):
            return facts.join(lookup, join_keys, how)
        lookup = materialize(lookup)
        lookup_rows = broadcast_size(lookup)
    if lookup_rows <= limits.broadcast_rows:
        return facts.join(broadcast(lookup), join_keys, how)
    return salted_join(
        facts, lookup, find_hot_keys(facts, join_keys, limits.task_rows), how
    )


def broadcast_size(df: DataFrame) -> int:
    """Return a materialized DataFrame's row count, adjusted for wide rows, to compare with the broadcast limit."""
    return max(row_count(df), estimated_bytes(df) // NARROW_ROW_BYTES)


def find_hot_keys(facts: DataFrame, keys: Sequence[str], task_rows: int) -> DataFrame:
    """Return the keys with more than about `task_rows` rows, and the number of ``_salts`` each needs.

    The result is materialized so that both sides of a join and any retried tasks see the same keys.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / task_rows)
    num_salts = ceil(count("*") / (fraction * task_rows)).cast("int").alias("_salts")
    salt_counts = (
        facts.select(*keys)
        .sample(fraction=fraction, seed=SEED)
        .groupBy(*keys)
        .agg(num_salts)
    )
    return materialize(
        salt_counts.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )


def with_salt(facts: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add a ``_salt`` column that distributes each hot key's rows across its salts and is 0 for other keys."""
    joined = facts.join(broadcast(hot_keys), hot_keys.columns[:-1], "left")
    return joined.withColumn(
        "_salt", hash_shard(coalesce("_salts", lit(1)), *facts.columns)
    ).drop("_salts")


def salted_join(
    facts: DataFrame, lookup: DataFrame, hot_keys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the key columns of `hot_keys`, replicating each hot key's lookup rows once per salt."""
    join_keys = hot_keys.columns[:-1]
    if not row_count(hot_keys):
        return facts.join(lookup, join_keys, how)
    salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    replicated = (
        lookup.join(broadcast(hot_keys), join_keys, "left")
        .withColumn("_salt", salts)
        .drop("_salts")
    )
    return (
        with_salt(facts, hot_keys)
        .join(replicated, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def group_by_task(df: DataFrame, task_id: Column, num_tasks: int) -> GroupedData:
    """Group rows by a `task_id` below `num_tasks`, assigning the groups to partitions round-robin.

    With a few expensive groups, hash partitioning would put some in the same partition, and adaptive query
    execution would coalesce them because their input is small relative to their compute cost.
    """
    num_partitions = min(num_tasks, MAX_PARTITIONS)
    assigned = df.withColumns(
        {"_task": task_id, "_partition": (task_id % num_partitions).cast("int")}
    )
    return assigned.repartitionById(num_partitions, "_partition").groupBy(
        "_partition", "_task"
    )
