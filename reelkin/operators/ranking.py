"""Top-k selection, full ranking and deterministic sampling without sorting a large group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id

from reelkin.functions.hashing import SEED, shuffle_key
from reelkin.functions.scores import DECIMALS, quantize_score
from reelkin.limits import Limits, are_small, parallelism
from reelkin.operators.skew import MAX_PARTITIONS, skew_aware_join
from reelkin.sources.scratch import materialize, row_count

DEFAULT_TOP_K = 10


def ranking_order(
    score_col: str, tiebreak_col: str, decimals: int = DECIMALS
) -> list[Column]:
    """Return the sort order used by all rankings: quantized score descending, then `tiebreak_col` ascending."""
    return [quantize_score(score_col, decimals).desc(), col(tiebreak_col)]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based ``rank``.

    Spark limits each group to `k` rows per task before the shuffle, so skewed groups are safe.
    That optimization only applies up to a configured threshold; a larger `k` falls back to `rank_all`.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank_all(df, group_cols, order_cols).filter(col("rank") <= k)
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    )
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("long"))


def top_weights_per_key(vectors: DataFrame, k: int) -> DataFrame:
    """Return the `k` entries with the largest ``weight`` for each ``key``, with their ``rank``."""
    return top_per_group(vectors, ["key"], [desc("weight")], k)


def rank_all(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    weight: str | None = None,
    *,
    at_most: tuple[int, int] | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, or a global rank if `group_cols` is empty.

    If `weight` is given, the rank is the running sum of that column, including the current row. `at_most` gives
    guaranteed upper bounds on the group count and group size. Without it, `df` is materialized and counted first.

    Groups too large for one task are range-partitioned by `order_cols`, which must define a total order. Each range
    is ranked independently and offset by the sizes of the preceding ranges.
    """
    task_rows = Limits.of(df).task_rows
    weight_sum = F.sum(lit(1) if weight is None else weight)

    def rank_within(keys: Sequence[str]) -> Column:
        return weight_sum.over(
            Window.partitionBy(*keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    def estimate_partitions(num_rows: int) -> int:
        return max(parallelism(df), math.ceil(num_rows / task_rows))

    def repartition_and_rank(num_rows: int) -> DataFrame:
        # Repartition to avoid a sort spill: the data may be far larger than the session's partitions were sized for.
        return df.repartition(
            min(estimate_partitions(num_rows), MAX_PARTITIONS), *group_cols
        ).withColumn("rank", rank_within(group_cols))

    if group_cols and at_most and at_most[1] <= task_rows:
        return repartition_and_rank(math.prod(at_most))
    df = materialize(df)
    if group_cols and are_small(df):
        return df.withColumn("rank", rank_within(group_cols))
    if group_cols and _max_group_size(df, group_cols) <= task_rows:
        return repartition_and_rank(row_count(df))

    num_ranges = estimate_partitions(row_count(df))
    # Range boundaries are sampled, so materialize the partition assignment before computing counts from it.
    partitioned = materialize(
        df.repartitionByRange(num_ranges, *group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]
    range_sizes = partitioned.groupBy(range_keys).agg(weight_sum.alias("_size"))
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = range_sizes.select(
        *range_keys, (cumulative_size - col("_size")).alias("_before")
    )
    ranked = skew_aware_join(
        partitioned.withColumn("rank", rank_within(range_keys)), offsets, range_keys
    )
    return ranked.select(*df.columns, (col("rank") + col("_before")).alias("rank"))


def _row_number(group_cols: Sequence[str], order_cols: Sequence[Column]) -> Column:
    return (
        row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_cols))
        .cast("long")
    )


def _max_group_size(df: DataFrame, group_cols: Sequence[str]) -> int:
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0


def top_k_rows(df: DataFrame, order_cols: Sequence[Column], k: int) -> DataFrame:
    """Return the global top `k` rows with their ``rank``. Each task emits only its local top `k`."""
    return (
        df.orderBy(*order_cols).limit(k).withColumn("rank", _row_number([], order_cols))
    )


def sample_users(df: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Return ``(user_id, draw_no)`` for `sample_size` users in `df`. The sample is deterministic for a given seed."""
    order_cols = [shuffle_key("user_id", seed), col("user_id")]
    return top_k_rows(
        df.select("user_id").distinct(), order_cols, sample_size
    ).withColumnRenamed("rank", "draw_no")
