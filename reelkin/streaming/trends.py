"""Streaming jobs that incrementally update daily trending films and co-watch counts for film pairs."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from reelkin.functions.hashing import hash_shard
from reelkin.functions.times import utc_date
from reelkin.limits import Limits, are_small, parallelism
from reelkin.operators.blocks import map_blocks
from reelkin.operators.items import MIN_COMMON_VIEWERS, added_cowatches, common_viewers
from reelkin.operators.ranking import DEFAULT_TOP_K, top_per_group
from reelkin.operators.similarity import filter_by_users
from reelkin.operators.skew import skew_aware_join
from reelkin.sources.ledger import CHANGED_IN, Appended, Ledger, Replaced, Summed
from reelkin.sources.scratch import materialize, row_count, new_scratch_path
from reelkin.sources.tables import is_play
from reelkin.streaming.arrivals import replay
from reelkin.streaming.runner import follow

ITEMS = "items array<struct<item_id:bigint,viewers:bigint,rank:bigint>>"
TRENDING_TABLES = {"lists": Replaced(f"watch_date date, {ITEMS}", ("watch_date",))}
# Maximum items in a watch history for incremental pair counting. Longer histories are counted at read time.
PAIRED_ITEMS = 512


class _PairCounts(Summed):
    """Item pair counts. Most pairs occur once, so they are shuffled in packed blocks without map-side aggregation."""

    def fold(self, changes: DataFrame) -> DataFrame:
        if are_small(changes):
            return super().fold(changes)
        keys = list(self.keys)
        aggregations = [("n_common", "sum"), (CHANGED_IN, "max")]

        def aggregate_block(block: pa.Table) -> pa.Table:
            aggregated = block.group_by(keys, use_threads=False).aggregate(aggregations)
            return aggregated.rename_columns(
                {f"{name}_{agg_func}": name for name, agg_func in aggregations}
            )

        num_blocks = max(
            parallelism(changes),
            math.ceil(row_count(changes) / (2 * Limits.of(changes).task_rows)),
        )
        # Co-locate an item's pairs so they pack well, but salt across several blocks to limit skew from popular films.
        block_id = hash_shard(
            num_blocks, keys[0], hash_shard(math.isqrt(num_blocks), keys[1])
        )
        return map_blocks(
            changes.withColumn("block", block_id),
            num_blocks,
            aggregate_block,
            f"{self.schema}, {CHANGED_IN} bigint",
        )


COWATCH_TABLES = {
    "cells": Appended("user_id bigint, item_id bigint"),
    "users": Replaced("user_id bigint, n_items bigint, paired boolean", ("user_id",)),
    "pairs": _PairCounts(
        "item_a bigint, item_b bigint, n_common bigint", ("item_a", "item_b")
    ),
}


def start_trending_stream(
    watches: DataFrame,
    location: str,
    k: int = DEFAULT_TOP_K,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top `k` items by distinct viewers per UTC day at `location`, accepting arbitrarily late plays.

    The stateful aggregation emits only the counts that changed. Counts never decrease, so a day's
    top `k` can be recomputed from its previous top `k` and the updated counts.
    """
    ledger = Ledger(watches.sparkSession, location, TRENDING_TABLES)
    daily_views = watches.select(
        utc_date("watched_at").alias("watch_date"), "item_id", "user_id"
    ).dropna()
    viewer_counts = (
        daily_views.dropDuplicates()
        .groupBy("watch_date", "item_id")
        .agg(count("*").alias("viewers"))
    )

    def compute_updates(updated_counts: DataFrame) -> dict[str, DataFrame]:
        previous_top_k = read_current_trending(ledger.spark, location).drop("rank")
        candidates = previous_top_k.join(
            updated_counts.select("watch_date").distinct(), "watch_date"
        ).union(updated_counts)
        latest_counts = candidates.groupBy("watch_date", "item_id").agg(
            F.max("viewers").alias("viewers")
        )
        top_k = top_per_group(
            latest_counts, ["watch_date"], [desc("viewers"), col("item_id")], k
        )
        items = collect_list(struct("item_id", "viewers", "rank")).alias("items")
        return {"lists": top_k.groupBy("watch_date").agg(items)}

    return follow(
        viewer_counts, ledger, compute_updates, interval, output_mode="update"
    )


def read_current_trending(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest ``(watch_date, item_id, viewers, rank)`` rows written by `start_trending_stream`."""
    return (
        Ledger(spark, location, TRENDING_TABLES)
        .read("lists")
        .select("watch_date", inline("items"))
    )


def stream_trending_items(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the watch feed and return each day's ten most watched films, a fallback for cold-start users."""
    location = location or new_scratch_path(spark, "stream")
    start_trending_stream(
        replay(spark, data_dir, "watches", location), location
    ).awaitTermination()
    return read_current_trending(spark, location)


def start_cowatch_stream(
    watches: DataFrame,
    location: str,
    max_paired_items: int = PAIRED_ITEMS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the number of common viewers for every item pair at `location`.

    Each micro-batch only pairs a user's new items with each other and with that user's existing items. When a user
    exceeds `max_paired_items`, their pairs are retracted from the counts and only their user-item interactions
    are retained, so no interaction generates more than `max_paired_items` pairs.
    """
    ledger = Ledger(watches.sparkSession, location, COWATCH_TABLES)

    def compute_updates(new_interactions: DataFrame) -> dict[str, DataFrame]:
        new_item_counts = materialize(new_interactions.groupBy("user_id").count())
        existing_users = ledger.read(
            "users",
            lambda df: skew_aware_join(df, new_item_counts, "user_id", "left_semi"),
        )
        n_items = zeroifnull("n_items") + col("count")
        was_paired = coalesce("paired", lit(True))
        user_columns = {
            "n_items": n_items,
            "was_paired": was_paired,
            "paired": was_paired & (n_items <= max_paired_items),
        }
        users = materialize(
            new_item_counts.join(existing_users, "user_id", "left").withColumns(
                user_columns
            )
        )

        history = materialize(
            skew_aware_join(ledger.read("cells"), users.filter("was_paired"), "user_id")
        )
        pair_deltas = added_cowatches(
            filter_by_users(new_interactions, users.filter("paired")),
            history.filter("paired"),
        )
        if row_count(over_limit_history := history.filter("not paired")):
            pair_deltas = pair_deltas.union(
                added_cowatches(over_limit_history, history.limit(0)).withColumn(
                    "n_common", -col("n_common")
                )
            )
        return {
            "cells": new_interactions,
            "users": users.select("user_id", "n_items", "paired"),
            "pairs": pair_deltas,
        }

    return follow(
        watches.filter(is_play()).select("user_id", "item_id").dropDuplicates(),
        ledger,
        compute_updates,
        interval,
    )


def read_current_cowatch(
    spark: SparkSession, location: str, min_common: int = MIN_COMMON_VIEWERS
) -> DataFrame:
    """Return ``(item_a, item_b, n_common)`` for pairs with at least `min_common` common viewers.

    The counts cover all plays processed by `start_cowatch_stream`.
    """
    tables = Ledger(spark, location, COWATCH_TABLES).read_all()
    return common_viewers(
        tables["pairs"],
        filter_by_users(tables["cells"], tables["users"].filter("not paired")),
        min_common,
    )


def stream_cowatch_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the watch feed and return common viewer counts per film pair, for "also watched" lists."""
    location = location or new_scratch_path(spark, "stream")
    start_cowatch_stream(
        replay(spark, data_dir, "watches", location), location
    ).awaitTermination()
    return read_current_cowatch(spark, location)
