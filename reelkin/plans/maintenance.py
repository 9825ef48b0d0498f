"""Jobs that maintain the serving model between full training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelkin.errors import StorageError
from reelkin.functions.hashing import NUM_BUCKETS
from reelkin.functions.vectors import VECTOR_TYPE
from reelkin.operators import diagnostics, matrix, tfidf
from reelkin.operators.tfidf import FrozenIdf
from reelkin.plans.training import write_model
from reelkin.sources import model_store
from reelkin.sources.ledger import Appended, Ledger, Replaced, Summed
from reelkin.sources.model_store import (
    StoredModel,
    saved_features,
    saved_model,
    get_saved_model_paths,
    saved_watched,
)
from reelkin.sources.scratch import materialize, new_scratch_path, scratch_scope
from reelkin.sources.tables import read_feed_plays, table_path
from reelkin.sources.versions import new_version, replace_table

FIRST_BATCH = "saved-model"
COUNT_TABLES = {
    "cells": Summed(
        "user_id bigint, item_id bigint, value double", ("user_id", "item_id")
    )
}
FEATURE_TABLES = {
    "features": Replaced(
        f"user_id bigint, raw_features {VECTOR_TYPE}, features {VECTOR_TYPE}",
        ("user_id",),
    ),
    "histories": Appended("user_id bigint, movie_ids array<bigint>"),
}


def load_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Register the saved tables as a model, load and validate it, and return a per-user summary."""
    location = location or new_scratch_path(spark, "model")
    model_store.register_model(spark, location, *get_saved_model_paths(data_dir))
    model = model_store.load_model(spark, location)
    return diagnostics.summarize_model(model.watched, model.features)


def audit_model(model: StoredModel, watched: DataFrame | None = None) -> DataFrame:
    """Find users whose histories in the model differ from its watched matrix, or from `watched` if provided."""
    history_plays = matrix.history_entries(model.histories(), "user_id", "movie_ids")
    return diagnostics.audit_model(
        model.watched if watched is None else watched, model.features, history_plays
    )


def audit_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose data is inconsistent between the two saved tables, e.g. after an interrupted save."""
    return audit_model(saved_model(spark, data_dir))


def repair_model(
    spark: SparkSession, watched_path: str, features_path: str, location: str
) -> DataFrame:
    """Rebuild the model from a watched matrix, save it at `location` and compare it with the input features.

    Training writes the matrix first, so it is the source of truth after an interruption. Neither input table is
    modified, and the repaired model is committed only after verifying that its two tables contain the same plays.

    Returns:
        The result of `diagnostics.diff_models` between the input features and the repaired model.
    """
    old_model = model_store.load_tables(spark, watched_path, features_path)
    with new_version(spark, location, "repaired") as version, scratch_scope(spark):
        write_model(version, old_model.watched, old_model.num_buckets)
        if mismatch := audit_model(
            model_store.load_tables(spark, *map(version.path, ("watched", "features")))
        ).first():
            raise StorageError(
                f"the repaired tables disagree on user {mismatch.user_id}"
            )
    new_model = model_store.load_model(spark, location)
    return diagnostics.diff_models(
        old_model.features,
        new_model.features,
        new_model.histories(),
        audit_model(old_model, new_model.watched),
    )


def repair_saved_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Recover a training run interrupted between its two writes, without the log, and report the changes."""
    return repair_model(
        spark,
        *get_saved_model_paths(data_dir),
        location or new_scratch_path(spark, "model"),
    )


def user_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the saved model can produce recommendations for each user, and the reason if not."""
    model = saved_model(spark, data_dir)
    return diagnostics.recommendation_coverage(model.watched, model.features)


def recover_saved_idf(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Recover and write the IDF used by the saved features. New histories must be weighted with the same IDF."""
    return replace_table(tfidf.recover_idf(saved_features(spark, data_dir)), location)


def merge_plays(
    watched: DataFrame, plays: DataFrame, location: str, batch: str | None = None
) -> DataFrame:
    """Upsert a batch of plays into the counts at `location`, which are initialized from `watched`.

    Reapplying a batch is a no-op. Batches are identified by content, or by the `batch` name if provided. A name
    must never be reused for different plays.

    Returns:
        Every stored count with its ``outcome``: ``inserted`` or ``updated`` by this batch, or ``kept`` if unchanged.
    """
    ledger = Ledger(plays.sparkSession, location, COUNT_TABLES)
    ledger.apply(FIRST_BATCH, lambda: {"cells": matrix.watched_counts(watched)})
    batch_counts = materialize(matrix.watched_counts(matrix.watched_entries(plays)))
    ledger.apply_rows(plays, lambda: {"cells": batch_counts}, batch)

    merged_counts = ledger.read("cells").join(
        batch_counts.withColumnRenamed("value", "added"), ["user_id", "item_id"], "left"
    )
    outcome = when(col("added").isNull(), "kept").when(
        col("added") == col("value"), "inserted"
    )
    return merged_counts.select(
        "user_id", "item_id", "value", outcome.otherwise("updated").alias("outcome")
    )


def merge_new_watches(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Upsert the feed into the saved model's watched counts as a single idempotent batch."""
    location = location or new_scratch_path(spark, "counts")
    return merge_plays(
        saved_watched(spark, data_dir),
        read_feed_plays(spark, data_dir),
        location,
        batch,
    )


def fold_in_plays(
    features_path: str,
    plays: DataFrame,
    location: str,
    batch: str | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Merge a batch of plays into a copy of a model's feature table at `location`, without refitting the IDF.

    Only users with new plays are rewritten. Batches are idempotent, as in `merge_plays`.

    Returns:
        The stored ``(user_id, raw_features, features)`` rows for all users.
    """
    ledger = Ledger(plays.sparkSession, location, FEATURE_TABLES)
    features = model_store.load_features(ledger.spark, features_path)
    idf = FrozenIdf.recover(features)

    def build_vectors(tf: DataFrame) -> DataFrame:
        return tfidf.build_feature_vectors(idf.weigh(tf), num_buckets)

    def build_initial_tables() -> dict[str, DataFrame]:
        histories = model_store.load_histories(ledger.spark, features_path)
        return {
            "features": build_vectors(tfidf.explode_term_frequencies(features)),
            "histories": histories,
        }

    def build_updates() -> dict[str, DataFrame]:
        counts = materialize(matrix.play_counts(plays))
        affected_users = counts.select("user_id").distinct()
        existing_features = ledger.read(
            "features", lambda df: df.join(affected_users, "user_id", "left_semi")
        )
        combined_tf = tfidf.explode_term_frequencies(existing_features).union(
            tfidf.compute_hashed_tf(counts, num_buckets)
        )
        return {
            "features": build_vectors(
                combined_tf.groupBy("user_id", "bucket").agg(F.sum("tf").alias("tf"))
            ),
            "histories": matrix.history_pages(counts).selectExpr(
                "user_id", "item_ids as movie_ids"
            ),
        }

    ledger.apply(FIRST_BATCH, build_initial_tables)
    ledger.apply_rows(plays, build_updates, batch)
    return ledger.read("features")


def update_saved_features(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Merge the feed into a stored copy of the model's features as a single idempotent batch."""
    location = location or new_scratch_path(spark, "features")
    updated_features = fold_in_plays(
        table_path(data_dir, "saved_features"),
        read_feed_plays(spark, data_dir),
        location,
        batch,
    )
    return tfidf.explode_weights(updated_features)
