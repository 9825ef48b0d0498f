"""Jobs that compute popularity, similarity and coverage for the films in the live feed."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import items
from reelkin.operators.graph import dense_core
from reelkin.operators.matrix import play_counts
from reelkin.plans.inputs import build_feed_counts
from reelkin.sources.tables import read_feed_plays

CORE_MIN_CELLS = 5


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all films by viewer count, as a baseline for personalized recommendations."""
    return items.item_popularity(build_feed_counts(spark, data_dir))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film, find the ten films with the most similar audience."""
    return items.similar_items(build_feed_counts(spark, data_dir))


def cowatch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find association rules between films with at least five common viewers and a confidence of at least 0.5."""
    return items.cowatch_rules(build_feed_counts(spark, data_dir))


def watch_core(
    spark: SparkSession, data_dir: str, min_cells: int = CORE_MIN_CELLS
) -> DataFrame:
    """Return the k-core of the user-item matrix, where every user and film has at least `min_cells` entries."""
    return dense_core(play_counts(read_feed_plays(spark, data_dir)), min_cells)
