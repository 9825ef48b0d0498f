"""Inference jobs that generate recommendations from a saved model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from reelkin.concurrency import run_concurrently
from reelkin.functions.hashing import SEED
from reelkin.functions.times import utc_midnight
from reelkin.operators import scoring
from reelkin.operators.answering import REQUEST_TABLES, Answerer
from reelkin.operators.matrix import history_entries, watched_counts
from reelkin.operators.ranking import ranking_order, rank_all, sample_users
from reelkin.operators.scoring import Recommender
from reelkin.operators.similarity import cells_with_neighbors, find_neighbors
from reelkin.operators.tfidf import FrozenIdf, compute_hashed_tf, l2_normalize
from reelkin.plans.ingest import convert
from reelkin.plans.inputs import (
    prepare_archive_folder,
    prepare_log_folder,
    load_serving_model,
)
from reelkin.plans.training import FIRST_RETRAINING_DAY, train_and_save_model, train
from reelkin.settings import Settings
from reelkin.sources.ledger import Ledger
from reelkin.sources.model_store import (
    StoredModel,
    load_model,
    load_tables,
    register_model,
    saved_model,
    get_saved_model_paths,
)
from reelkin.sources.scratch import (
    freeing_shuffles,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from reelkin.sources.tables import (
    read_feed_plays,
    read_input,
    read_requesting_users,
    visitor_histories,
)
from reelkin.sources.versions import find_latest_version, replace_table

REASONS_PER_ITEM = 3


def sample_user(model: Recommender, seed: int = SEED) -> DataFrame:
    """Reproducibly sample one ``user_id`` from the model's users with at least one neighbor."""
    return sample_users(cells_with_neighbors(model.profiles), 1, seed).select("user_id")


def infer(
    spark: SparkSession,
    settings: Settings,
    users: DataFrame | None = None,
    *,
    everyone: bool = False,
) -> DataFrame:
    """Recommend from the configured watched and feature tables, defaulting to the model saved by `train`.

    Scores the distinct `users` if provided, otherwise all users if `everyone` is set, otherwise one sampled user.

    Raises:
        StorageError: if the model location has no completed training run, or a table is missing or corrupt.
    """
    if settings.watched_path or settings.features_path:
        stored_model = load_tables(
            spark, settings.required("watched_path"), settings.required("features_path")
        )
    else:
        stored_model = load_model(spark, settings.required("model_location"))
    model = Recommender.from_tables(stored_model.watched, stored_model.features)
    if users is None and not everyone:
        users = sample_user(model, settings.seed)
    return scoring.recommend(model, users, settings.list_length)


def recommend_random_user(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Spot-check the saved model by returning the top 10 items for one reproducibly sampled user."""
    model = load_serving_model(spark, data_dir)
    return scoring.recommend(model, sample_user(model, seed))


def recommend_requested_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute each requesting user's top 10 items from the saved model and overwrite the output table."""
    recommendations = scoring.recommend(
        load_serving_model(spark, data_dir), read_requesting_users(spark, data_dir)
    )
    return replace_table(recommendations, location)


def train_then_recommend(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the production pipeline: train on the text log, then serve all requests from the resulting model."""
    settings = Settings(model_location=location or new_scratch_path(spark, "model"))
    with scratch_scope(spark), freeing_shuffles(spark):
        train(spark, settings, prepare_log_folder(spark, data_dir))
    return infer(spark, settings, read_requesting_users(spark, data_dir))


def archives_to_recommendations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Convert the archives to a text log, train on it and serve all requests.

    Each stage reads only the previous stage's output, saved under ``log`` and ``model`` at `location`, so an
    interrupted run can resume from `train` or `infer`.
    """
    location = location or new_scratch_path(spark, "chain")
    settings = Settings(log_path=f"{location}/log", model_location=f"{location}/model")
    convert(
        spark,
        prepare_archive_folder(spark, data_dir),
        settings.log_path,
        escaped_names=True,
    )
    train(spark, settings)
    return infer(spark, settings, read_requesting_users(spark, data_dir))


def answer_requests(
    requests: DataFrame, stored_model: StoredModel, location: str
) -> None:
    """Add a model's responses to the `REQUEST_TABLES` at `location`, skipping requests already served."""
    ledger = Ledger(requests.sparkSession, location, REQUEST_TABLES)
    unique_requests = (
        requests.select("request_id", "user_id").dropna().dropDuplicates(["request_id"])
    )
    with scratch_scope(requests.sparkSession), freeing_shuffles(requests.sparkSession):
        pending_requests = materialize(
            unique_requests.join(ledger.read("answers"), "request_id", "left_anti")
        )
        if not pending_requests.isEmpty():
            ledger.apply_rows(
                pending_requests,
                lambda: Answerer(ledger, stored_model).changes(pending_requests),
            )


def serve_through_model_switch(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    switch_day: date = FIRST_RETRAINING_DAY,
) -> DataFrame:
    """Serve from the saved model, then cut over to one trained on the plays received before `switch_day`.

    `location` holds the numbered ``model`` versions and one ``answers`` table, which records each response's model
    version. Completed steps are skipped, so the job can be rerun after an interruption.
    """
    location = location or new_scratch_path(spark, "service")
    model_path = f"{location}/model"
    answers_path = f"{location}/answers"
    cutover_time = utc_midnight(switch_day)
    requests = read_input(spark, data_dir, "rec_requests")
    before_cutover = col("requested_at") < cutover_time

    if not find_latest_version(spark, model_path, "saved"):
        register_model(
            spark, model_path, *get_saved_model_paths(data_dir), label="saved"
        )
    answer_requests(
        requests.filter(before_cutover),
        load_model(spark, model_path, "saved"),
        answers_path,
    )

    retrained_label = f"plays before {switch_day}"
    if not find_latest_version(spark, model_path, retrained_label):
        train_and_save_model(
            read_feed_plays(spark, data_dir).filter(col("received_at") < cutover_time),
            model_path,
            label=retrained_label,
        )
    answer_requests(
        requests.filter(~before_cutover),
        load_model(spark, model_path, retrained_label),
        answers_path,
    )

    responses = Ledger(spark, answers_path, REQUEST_TABLES).read("answers")
    return responses.select("request_id", "user_id", "model_version", inline("items"))


def score_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all items watched by each requesting user's neighbors, for callers that apply their own ranking."""
    return scoring.all_scores(
        load_serving_model(spark, data_dir), read_requesting_users(spark, data_dir)
    )


def rank_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored items for each requesting user, for callers that filter or paginate the results."""
    items = (
        watched_counts(saved_model(spark, data_dir).watched)
        .select("item_id")
        .distinct()
    )
    size_bounds = read_requesting_users(spark, data_dir).count(), items.count()
    return rank_all(
        score_items(spark, data_dir),
        ["user_id"],
        ranking_order("score", "item_id"),
        at_most=size_bounds,
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items for each requesting user, padding short lists with popular items."""
    model = load_serving_model(spark, data_dir)
    users = read_requesting_users(spark, data_dir)
    return scoring.fill_with_popular(
        scoring.recommend(model, users), users, model.counts
    )


def recommend_for_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items for anonymous visitors by weighting their histories with the saved model's IDF."""
    stored_model = saved_model(spark, data_dir)
    model, idf = run_concurrently(
        spark,
        lambda: Recommender.from_tables(stored_model.watched, stored_model.features),
        lambda: FrozenIdf.recover(stored_model.features),
    )
    plays = history_entries(
        visitor_histories(spark, data_dir), "visitor_id", "item_ids"
    ).withColumn("plays", lit(1))
    weights = idf.weigh(
        compute_hashed_tf(plays, stored_model.num_buckets, "visitor_id")
    )
    return scoring.recommend_for_profiles(
        model,
        l2_normalize(weights, "visitor_id", stored_model.num_buckets),
        "visitor_id",
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 contributing neighbors for each item recommended to a requesting user."""
    return scoring.explain(
        load_serving_model(spark, data_dir),
        read_requesting_users(spark, data_dir),
        REASONS_PER_ITEM,
    )


def audience_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's target audience for promotion: the 10 highest-scoring users who have not played it."""
    return scoring.top_users_per_item(load_serving_model(spark, data_dir))
