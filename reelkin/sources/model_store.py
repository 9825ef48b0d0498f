"""Model persistence: a watched matrix and a feature table that are replaced and loaded together.

* ``watched(i, j, value)`` has one entry per play of item `j` by user `i`.
* ``features(user_id, movie_ids, raw_features, features, page_no, n_plays, n_pages)`` has one row per page
  of each user's history. Page 0 also holds the user's bucket counts and TF-IDF weights. Externally produced
  tables may omit the last three columns, in which case they have one row per user.
"""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unwrap_udt
from pyspark.sql.types import IntegralType, NumericType, UserDefinedType

from reelkin.errors import StorageError
from reelkin.functions.hashing import NUM_BUCKETS, content_digest
from reelkin.functions.vectors import VECTOR_TYPE
from reelkin.operators.matrix import validate_history_pages
from reelkin.sources.files import SharedPath
from reelkin.sources.tables import table_path
from reelkin.sources.versions import Version, get_current_version, new_version

FEATURE_TYPES = {
    "user_id": "bigint",
    "movie_ids": "array<bigint>",
    "raw_features": VECTOR_TYPE,
    "features": VECTOR_TYPE,
}
PAGE_COLUMNS = ("page_no", "n_plays", "n_pages")


@dataclass(frozen=True)
class StoredModel:
    """A model's tables, loaded from storage.

    Attributes:
        watched: the watched matrix as ``(user_id, item_id, value)``.
        feature_rows: the full feature table, including all history pages.
        version: the version number, if the model was loaded from a versioned location.
    """

    watched: DataFrame
    feature_rows: DataFrame
    num_buckets: int = NUM_BUCKETS
    version: int | None = None

    @property
    def features(self) -> DataFrame:
        """The feature vectors ``(user_id, raw_features, features)``, one row per user."""
        return _select_vectors(self.feature_rows)

    def histories(self) -> DataFrame:
        """Return ``(user_id, movie_ids)``, one row per history page. Raises `StorageError` if a page is missing."""
        return _select_histories(self.feature_rows)

    def digest(self) -> str:
        """Return a content hash that changes whenever the model's recommendations could change."""
        return content_digest(self.watched, self.features.select("user_id", "features"))


def save_watched(version: Version, entries: DataFrame) -> None:
    """Write the watched matrix ``(user_id, item_id, value)`` to an uncommitted model version."""
    version.write(
        watched=entries.select("user_id", "item_id", "value").toDF("i", "j", "value")
    )
    _record_table_metadata(entries.sparkSession, version, "watched")


def save_features(
    version: Version, vectors: DataFrame, pages: DataFrame, num_buckets: int
) -> None:
    """Join each user's vectors to their `history_pages` and write the result as the version's feature table."""
    joined = pages.join(
        vectors.withColumn("page_no", lit(0).cast("long")),
        ["user_id", "page_no"],
        "left",
    )
    version.write(
        features=joined.withColumnRenamed("item_ids", "movie_ids").select(
            *FEATURE_TYPES, *PAGE_COLUMNS
        )
    )
    version.details["num_buckets"] = num_buckets
    _record_table_metadata(vectors.sparkSession, version, "features")


def register_model(
    spark: SparkSession,
    location: str,
    watched_path: str,
    features_path: str,
    num_buckets: int = NUM_BUCKETS,
    label: str = "registered",
) -> None:
    """Register existing watched and feature tables as the model at `location`, without copying them."""
    with new_version(spark, location, label) as version:
        load_watched(spark, watched_path)
        load_features(spark, features_path)
        _record_table_metadata(
            spark, version, "watched", SharedPath(spark, watched_path).uri()
        )
        _record_table_metadata(
            spark, version, "features", SharedPath(spark, features_path).uri()
        )
        version.details["num_buckets"] = num_buckets


def _record_table_metadata(
    spark: SparkSession, version: Version, table: str, elsewhere: str | None = None
) -> None:
    size_bytes = SharedPath(spark, elsewhere or version.path(table)).size()
    version.details[table] = {"path": elsewhere, "bytes": size_bytes}


def _resolve_table_path(spark: SparkSession, version: Version, table: str) -> str:
    if table not in version.details:
        raise StorageError(f"{version.location} holds no model")
    path = SharedPath(spark, version.details[table]["path"] or version.path(table))
    if path.exists() and path.size() != version.details[table]["bytes"]:
        raise StorageError(
            f"the {table} table at {path} is incomplete or was changed after it was stored"
        )
    return str(path)


def load_model(
    spark: SparkSession, location: str, label: str | None = None
) -> StoredModel:
    """Load the current model at `location`, or the latest one with the given `label`.

    Raises:
        StorageError: if no model exists, or either table is missing, is incomplete or has the wrong schema.
    """
    version = get_current_version(spark, location, label)
    return StoredModel(
        load_watched(spark, _resolve_table_path(spark, version, "watched")),
        _read_feature_rows(spark, _resolve_table_path(spark, version, "features")),
        version.details["num_buckets"],
        version.number,
    )


def load_tables(
    spark: SparkSession,
    watched_path: str,
    features_path: str,
    num_buckets: int = NUM_BUCKETS,
) -> StoredModel:
    """Load a model from two separately stored tables, with the same schema validation as `load_model`."""
    return StoredModel(
        load_watched(spark, watched_path),
        _read_feature_rows(spark, features_path),
        num_buckets,
    )


def load_watched(spark: SparkSession, path: str) -> DataFrame:
    """Load a three-column Parquet table as ``(user_id, item_id, value)``, matching columns by position."""
    table = _read_complete_table(spark, path)
    actual_types = [field.dataType for field in table.schema]
    expected_types = [IntegralType, IntegralType, NumericType]
    if len(actual_types) != len(expected_types) or not all(
        map(isinstance, actual_types, expected_types)
    ):
        raise StorageError(
            f"{path} is no watched matrix: it has the columns {table.schema.simpleString()}"
        )
    return table.toDF("i", "j", "v").selectExpr(
        "bigint(i) as user_id", "bigint(j) as item_id", "double(v) as value"
    )


def load_features(spark: SparkSession, path: str) -> DataFrame:
    """Load the user vectors from the feature table at `path`. See `StoredModel.features`."""
    return _select_vectors(_read_feature_rows(spark, path))


def load_histories(spark: SparkSession, path: str) -> DataFrame:
    """Load the user histories from the feature table at `path`. See `StoredModel.histories`."""
    return _select_histories(_read_feature_rows(spark, path))


def _select_vectors(df: DataFrame) -> DataFrame:
    return (df.filter("page_no = 0") if "page_no" in df.columns else df).drop(
        "movie_ids", *PAGE_COLUMNS
    )


def _select_histories(df: DataFrame) -> DataFrame:
    if "page_no" in df.columns:
        validate_history_pages(df.withColumnRenamed("movie_ids", "item_ids"))
    return df.select("user_id", "movie_ids")


def _read_feature_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a feature table. Also accepts Spark ML vectors and the column name ``rawFeatures``."""
    table = _read_complete_table(spark, path).withColumnRenamed(
        "rawFeatures", "raw_features"
    )
    for field in table.schema:
        if isinstance(field.dataType, UserDefinedType):
            table = table.withColumn(field.name, unwrap_udt(field.name))
    dtypes = dict(table.dtypes)
    for name, expected in FEATURE_TYPES.items():
        if dtypes.get(name) != expected:
            raise StorageError(
                f"{path} is no feature table: {name} is {dtypes.get(name, 'missing')}, not {expected}"
            )
    return table.select(
        *FEATURE_TYPES, *(PAGE_COLUMNS if set(PAGE_COLUMNS) <= set(dtypes) else ())
    )


def _read_complete_table(spark: SparkSession, path: str) -> DataFrame:
    table_dir = SharedPath(spark, path)
    if not table_dir.exists():
        raise StorageError(f"the model table {path} is missing")
    if (table_dir / "_temporary").exists() and not (table_dir / "_SUCCESS").exists():
        raise StorageError(
            f"the model table {path} is incomplete: its writer did not finish"
        )
    try:
        return spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise StorageError(
            f"the model table {path} is incomplete or not Parquet"
        ) from error


def get_saved_model_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the deployed model's watched matrix and feature table under `data_dir`."""
    return table_path(data_dir, "saved_watched"), table_path(data_dir, "saved_features")


def saved_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deployed model's watched matrix from the ``saved_watched`` table in `data_dir`."""
    return load_watched(spark, table_path(data_dir, "saved_watched"))


def saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deployed model's features from the ``saved_features`` table in `data_dir`."""
    return load_features(spark, table_path(data_dir, "saved_features"))


def saved_model(spark: SparkSession, data_dir: str) -> StoredModel:
    """Load both tables of the deployed model from `data_dir`."""
    return load_tables(spark, *get_saved_model_paths(data_dir))
