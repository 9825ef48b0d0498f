"""The user-item interaction matrix, in coordinate (one row per cell) and array formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    least,
    lit,
    sort_array,
    struct,
    transform,
    try_add,
    when,
    zeroifnull,
)

from reelkin.errors import StorageError
from reelkin.limits import Limits
from reelkin.operators.ranking import rank_all
from reelkin.operators.skew import skew_aware_join
from reelkin.sources.scratch import materialize


def watched_entries(plays: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, value)`` with the value 1.0 for each play, including repeats."""
    return plays.select("user_id", "item_id", lit(1.0).alias("value"))


def history_entries(histories: DataFrame, id_col: str, items_col: str) -> DataFrame:
    """Explode `items_col` into ``(<id_col>, item_id, value)`` rows with the value 1.0, dropping null items."""
    entries = histories.select(
        id_col, explode(items_col).alias("item_id"), lit(1.0).alias("value")
    )
    return entries.filter(col("item_id").isNotNull())


def watched_counts(entries: DataFrame) -> DataFrame:
    """Sum entries into one ``(user_id, item_id, value)`` row per user-item pair."""
    return entries.groupBy("user_id", "item_id").agg(F.sum("value").alias("value"))


def play_counts(plays: DataFrame) -> DataFrame:
    """Count plays per user-item pair, returning ``(user_id, item_id, plays)``."""
    return plays.groupBy("user_id", "item_id").agg(count("*").alias("plays"))


def with_degrees(cells: DataFrame) -> DataFrame:
    """Add the item's ``viewers`` and the user's ``n_items`` to distinct ``(user_id, item_id)`` rows and materialize."""
    enriched = cells.select("user_id", "item_id")
    for key, degree_col in (("item_id", "viewers"), ("user_id", "n_items")):
        enriched = skew_aware_join(
            enriched, cells.groupBy(key).agg(count("*").alias(degree_col)), key
        )
    return materialize(enriched)


def matrix_shape(entries: DataFrame) -> DataFrame:
    """Return one row with the matrix dimensions (largest index plus 1) and occupancy counts."""
    cells = materialize(play_counts(entries))
    negative_id_plays = when(least("user_id", "item_id") < 0, col("plays"))
    totals = cells.agg(
        try_add(F.max("user_id"), lit(1)).alias("n_rows"),
        try_add(F.max("item_id"), lit(1)).alias("n_cols"),
        count("*").alias("n_cells"),
        zeroifnull(F.sum("plays")).alias("n_entries"),
        zeroifnull(F.sum(negative_id_plays)).alias("n_negative"),
    )
    return totals.select(
        "n_rows",
        "n_cols",
        distinct_count(cells, "user_id").alias("n_users"),
        distinct_count(cells, "item_id").alias("n_items"),
        "n_cells",
        "n_entries",
        "n_negative",
    )


def distinct_count(df: DataFrame, column: str) -> Column:
    """Return the exact distinct count of a column as a scalar subquery."""
    return df.agg(count_distinct(column)).scalar()


def user_histories(counts: DataFrame) -> DataFrame:
    """Return ``(user_id, item_ids, n_plays, n_items)`` with each user's full history as one ascending array.

    Only distinct items are collected; repeat plays are expanded last. Row size still grows with
    the history, so prefer `history_pages` when a history may be too large for one row.
    """
    return counts.groupBy("user_id").agg(
        _expand_play_counts().alias("item_ids"),
        F.sum("plays").alias("n_plays"),
        count("*").alias("n_items"),
    )


def history_pages(counts: DataFrame, page_size: int | None = None) -> DataFrame:
    """Split each ascending history into ``(user_id, page_no, item_ids, n_plays, n_pages)`` pages of `page_size` plays.

    Pages are numbered from 0, and each records the total history length so that missing pages can be detected.
    No aggregation collects more than one page. The page size defaults to `Limits.task_rows`.
    """
    size = page_size or Limits.of(counts).task_rows
    counts = materialize(counts)
    ranked = rank_all(counts, ["user_id"], [col("item_id")], weight="plays")
    # Repeat plays of one item may span several pages.
    exploded = ranked.selectExpr(
        "*",
        f"explode(sequence((rank - plays) div {size}, (rank - 1) div {size})) as page_no",
    )
    page_plays = expr(
        f"least(rank, (page_no + 1) * {size}) - greatest(rank - plays, page_no * {size})"
    )
    pages = (
        exploded.withColumn("plays", page_plays)
        .groupBy("user_id", "page_no")
        .agg(_expand_play_counts().alias("item_ids"))
    )
    lengths = counts.groupBy("user_id").agg(F.sum("plays").alias("n_plays"))
    return skew_aware_join(pages, lengths, "user_id").withColumn(
        "n_pages", expr(f"(n_plays - 1) div {size} + 1")
    )


def validate_history_pages(pages: DataFrame) -> None:
    """Raise a `StorageError` unless each user's pages from `history_pages` are all present exactly once."""
    is_complete = (
        (F.sum(F.size("item_ids")) == F.max("n_plays"))
        & (count("*") == F.max("n_pages"))
        & (count_distinct("page_no") == F.max("n_pages"))
    )
    if (
        invalid_row := pages.groupBy("user_id")
        .agg(is_complete.alias("whole"))
        .filter("whole is not true")
        .first()
    ):
        raise StorageError(
            f"the stored pages of user {invalid_row.user_id} do not add up to the recorded history"
        )


def _expand_play_counts() -> Column:
    counts = sort_array(collect_list(struct("item_id", "plays")))
    return flatten(
        transform(
            counts,
            lambda entry: array_repeat(entry["item_id"], entry["plays"].cast("int")),
        )
    )


def collect_cells(
    cells: DataFrame, group_cols: Sequence[str], **array_cols: str
) -> DataFrame:
    """Collect the named columns into parallel arrays per group, sorted by the first column."""
    grouped = cells.groupBy(*group_cols).agg(
        sort_array(collect_list(struct(*array_cols.values()))).alias("cells")
    )
    return grouped.select(
        *group_cols,
        *(col("cells")[column].alias(name) for name, column in array_cols.items()),
    )


def transpose(cells: DataFrame, group_cols: Sequence[str] = ("bucket",)) -> DataFrame:
    """Build an inverted index ``(bucket, n_users, user_ids, weights)`` from ``(user_id, bucket, weight)``.

    User ids are in ascending order. Row size grows with the number of users in the bucket, so prefer
    `transpose_in_pages` when a bucket may be too large for one row.
    """
    index = collect_cells(cells, group_cols, user_ids="user_id", weights="weight")
    return index.select(
        *group_cols,
        F.size("user_ids").cast("long").alias("n_users"),
        "user_ids",
        "weights",
    )


def transpose_in_pages(cells: DataFrame, page_size: int) -> DataFrame:
    """Like `transpose`, but split each bucket into consecutive rows of `page_size` users, numbered by ``page``."""
    ranked = rank_all(cells, ["bucket"], [col("user_id")])
    return transpose(
        ranked.withColumn("page", expr(f"(rank - 1) div {page_size}")),
        ["bucket", "page"],
    )
