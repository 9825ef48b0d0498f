"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

SCHEMAS = {
    "watches": "user_id bigint, item_id bigint, watched_at timestamp, received_at timestamp",
    "watch_lines": "file_name string, line_no bigint, line string",
    "watch_archives": "file_name string, content binary",
    "rec_requests": "request_id bigint, user_id bigint, requested_at timestamp",
    "visitor_histories": "visitor_id bigint, item_ids array<bigint>",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_play() -> Column:
    """Return a predicate that matches rows with a non-null ``user_id`` and ``item_id``."""
    return col("user_id").isNotNull() & col("item_id").isNotNull()


def read_feed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plays and their timestamps from the live feed. Duplicate rows count as separate plays."""
    return read_input(spark, data_dir, "watches").filter(is_play())


def read_requesting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct non-null ``user_id`` values from the recommendation requests."""
    return (
        read_input(spark, data_dir, "rec_requests")
        .select("user_id")
        .dropna()
        .distinct()
    )


def visitor_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(visitor_id, item_ids)`` for signed-out visitors, deduplicating resent histories by ``visitor_id``."""
    return read_input(spark, data_dir, "visitor_histories").dropDuplicates(
        ["visitor_id"]
    )


def read_purchase_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order line items as plays, mapping customers to users and parts to items."""
    line_items = read_input(spark, data_dir, "lineitem")
    orders = read_input(spark, data_dir, "orders")
    return (
        line_items.join(orders, col("l_orderkey") == col("o_orderkey"))
        .select(col("o_custkey").alias("user_id"), col("l_partkey").alias("item_id"))
        .filter(is_play())
    )
