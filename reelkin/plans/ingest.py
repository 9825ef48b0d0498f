"""Jobs that validate, convert and combine plays from the feed, the text log and the archives."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from reelkin.operators.diagnostics import find_duplicate_files
from reelkin.plans.inputs import prepare_archive_folder, prepare_log_folder
from reelkin.sources import archives, text_log
from reelkin.sources.scratch import materialize, new_scratch_path
from reelkin.sources.tables import read_feed_plays, is_play, read_input
from reelkin.sources.versions import replace_tables


def convert(
    spark: SparkSession,
    archive_path: str,
    log_location: str,
    *,
    strict: bool = False,
    escaped_names: bool = False
) -> DataFrame:
    """Overwrite the text log at `log_location` with the plays from the ``.npz`` files at `archive_path`.

    Invalid arrays and unreadable or hidden files are recorded in the location's ``rejects`` table. With `strict`,
    they fail the job before anything is overwritten. Set `escaped_names` for a folder restored from a table.

    Returns:
        ``(file_name, array_name, row_no, user_id, item_id)``: the lineage of each written line.
    """
    files = archives.read_archives(spark, archive_path, escaped_names=escaped_names)
    decoded = materialize(archives.decode_archives(files))
    plays = archives.extract_archive_plays(decoded)
    text_log.write_interactions(
        plays, log_location, archives.archive_rejects(decoded, strict=strict)
    )
    return plays


def convert_archives(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Convert the archives into the text log used for training, and return each play with its lineage."""
    return convert(
        spark,
        prepare_archive_folder(spark, data_dir),
        location or new_scratch_path(spark, "log"),
        escaped_names=True,
    )


def inspect_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every array in the archives with its size and whether it can be converted."""
    return archives.summarize_archives(
        archives.decode_archives(read_input(spark, data_dir, "watch_archives"))
    )


def duplicate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical archives with different names, whose plays are double-counted during conversion."""
    return find_duplicate_files(read_input(spark, data_dir, "watch_archives"))


def parse_watch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw log line into a user ID and an item ID, or report why it is invalid."""
    return text_log.parse_lines(read_input(spark, data_dir, "watch_lines")).drop("line")


def scan_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text log files the same way as training, and return the valid plays."""
    return text_log.scan_interactions(spark, prepare_log_folder(spark, data_dir))


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether strict training would accept each log file, along with its first invalid line, if any."""
    return text_log.validate_files(read_input(spark, data_dir, "watch_lines"))


def export_watch_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the live feed's plays to the text log used for training, and return the written lines."""
    location = location or new_scratch_path(spark, "log")
    text_log.write_interactions(read_feed_plays(spark, data_dir), location)
    return text_log.read_lines(spark, location)


def combine_watch_sources(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count plays by user and item across the feed, the text log and the archives, with a column per source.

    Counts are written to the ``data`` table, and each source's rejected records to ``feed_rejects``,
    ``line_rejects`` and ``archive_rejects``.
    """
    feed = read_input(spark, data_dir, "watches")
    lines = text_log.parse_lines(read_input(spark, data_dir, "watch_lines"))
    decoded = materialize(
        archives.decode_archives(read_input(spark, data_dir, "watch_archives"))
    )
    sources = {"from_feed": feed, "from_lines": lines, "from_archives": decoded}

    tagged_plays = (
        df.filter(is_play()).select("user_id", "item_id", lit(name).alias("source"))
        for name, df in sources.items()
    )
    source_counts = [count_if(col("source") == name).alias(name) for name in sources]
    version = replace_tables(
        location,
        data=reduce(DataFrame.union, tagged_plays)
        .groupBy("user_id", "item_id")
        .agg(*source_counts, count("*").alias("plays")),
        feed_rejects=feed.filter(~is_play()),
        line_rejects=lines.filter(~is_play()).drop("user_id", "item_id"),
        archive_rejects=archives.archive_rejects(decoded),
    )
    return version.read(spark, "data")
