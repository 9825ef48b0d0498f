"""Shared job inputs prepared from the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelkin.operators.evaluation import Holdout
from reelkin.operators.matrix import play_counts
from reelkin.operators.scoring import Recommender
from reelkin.operators.tfidf import fit_profiles
from reelkin.sources.model_store import saved_model
from reelkin.sources.restore import restore_archive_files, restore_log_files
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import read_feed_plays, read_input

FIRST_TEST_DAY = date(2025, 3, 15)


def load_unaggregated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed with ``plays`` set to 1 per row, for jobs that aggregate by a key other than item."""
    return read_feed_plays(spark, data_dir).withColumn("plays", lit(1))


def build_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live feed into materialized play counts ``(user_id, item_id, plays)``."""
    return materialize(play_counts(read_feed_plays(spark, data_dir)))


def build_feed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build materialized, L2-normalized TF-IDF profiles for the live feed's users."""
    return fit_profiles(load_unaggregated_plays(spark, data_dir))


def build_feed_holdout(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> Holdout:
    """Split the live feed by date into training plays and a holdout set of items new to each user."""
    return Holdout.split(read_feed_plays(spark, data_dir), first_test_day)


def load_serving_model(spark: SparkSession, data_dir: str) -> Recommender:
    """Load and validate the saved model for scoring."""
    stored_model = saved_model(spark, data_dir)
    return Recommender.from_tables(stored_model.watched, stored_model.features)


def prepare_log_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the log to a folder of text files and return its path."""
    return restore_log_files(read_input(spark, data_dir, "watch_lines"))


def prepare_archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archives to a folder of ``.npz`` files and return its path."""
    return restore_archive_files(read_input(spark, data_dir, "watch_archives"))
