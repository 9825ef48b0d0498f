"""Training jobs that fit a model on plays and save it."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.concurrency import run_concurrently
from reelkin.functions.hashing import NUM_BUCKETS
from reelkin.functions.times import utc_midnight
from reelkin.operators.diagnostics import summarize_model
from reelkin.operators.matrix import history_pages, play_counts, watched_entries
from reelkin.operators.tfidf import (
    build_feature_vectors,
    fit_weights,
    user_norms,
    explode_weights,
)
from reelkin.plans.inputs import prepare_log_folder
from reelkin.settings import Settings
from reelkin.sources import model_store, text_log
from reelkin.sources.scratch import (
    freeing_shuffles,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from reelkin.sources.tables import read_feed_plays, is_play
from reelkin.sources.versions import Version, new_version

log = logging.getLogger(__name__)

FIRST_RETRAINING_DAY = date(2025, 2, 15)


def write_model(version: Version, plays: DataFrame, num_buckets: int) -> None:
    """Fit a model on `plays` and write its watched and feature tables to an uncommitted version."""
    spark = plays.sparkSession
    model_store.save_watched(version, watched_entries(plays))
    # Derive features from the saved entries so both tables stay consistent even if the input is still growing.
    counts = materialize(
        play_counts(model_store.load_watched(spark, version.path("watched")))
    )
    weights, pages = run_concurrently(
        spark, lambda: fit_weights(counts, num_buckets), lambda: history_pages(counts)
    )
    model_store.save_features(
        version, build_feature_vectors(weights, num_buckets), pages, num_buckets
    )


def train_and_save_model(
    plays: DataFrame, location: str, num_buckets: int = NUM_BUCKETS, label: str = "full"
) -> None:
    """Train on one ``(user_id, item_id)`` row per play and atomically replace the model at `location`.

    The previous model stays current until all new tables are written, so an interrupted run
    does not affect readers and is safe to retry.
    """
    spark = plays.sparkSession
    with new_version(spark, location, label) as version, scratch_scope(
        spark
    ), freeing_shuffles(spark):
        write_model(version, plays, num_buckets)


def train(spark: SparkSession, settings: Settings, log_path: str | None = None) -> None:
    """Train on a text log and save the model, with the same guarantees as `train_and_save_model`.

    `log_path` defaults to the path in `settings`. Malformed lines are written to the model's
    ``rejects`` table with their file name and line number.

    Raises:
        BadInputError: if the log does not exist, or on the first malformed line in strict mode.
    """
    log_path = log_path or settings.required("log_path")
    lines = text_log.read_lines(spark, log_path)
    with new_version(
        spark, settings.required("model_location")
    ) as version, scratch_scope(spark):
        parsed = materialize(text_log.parse_in_place(text_log.with_source(lines)))
        if settings.strict:
            text_log.require_good_lines(parsed)
        run_concurrently(
            spark,
            lambda: write_model(
                version, parsed.filter(is_play()), settings.num_buckets
            ),
            lambda: version.write(rejects=text_log.bad_lines(parsed)),
        )
    log.info(
        "trained on %s and stored model %s at %s",
        log_path,
        version.name,
        version.location,
    )


def train_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Train on the raw text log, save the model and return its counts and weights reloaded from storage."""
    settings = Settings(model_location=location or new_scratch_path(spark, "model"))
    train(spark, settings, prepare_log_folder(spark, data_dir))
    return explode_weights(
        model_store.load_model(spark, settings.model_location).features
    )


def retrain_replace_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_day: date = FIRST_RETRAINING_DAY,
) -> DataFrame:
    """Train on feed plays before `first_day`, retrain on the later plays and summarize the replacement model."""
    location = location or new_scratch_path(spark, "model")
    plays = read_feed_plays(spark, data_dir)
    is_before_cutoff = col("received_at") < utc_midnight(first_day)
    train_and_save_model(plays.filter(is_before_cutoff), location)
    train_and_save_model(plays.filter(~is_before_cutoff), location)

    model = model_store.load_model(spark, location)
    summary = summarize_model(model.watched, model.features).join(
        user_norms(model.features), "user_id"
    )
    return summary.select("user_id", "n_watched", "n_buckets", "norm")
