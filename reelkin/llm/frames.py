"""Column expressions and joins shared by the corpus operators. All of them run inside the JVM."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    from_json,
    lit,
    sort_array,
    struct,
    transform,
)

from reelkin.limits import estimated_bytes
from reelkin.operators.skew import skew_aware_join
from reelkin.sources.scratch import materialize, row_count

# Bytes counted as one row when comparing a materialized table against the broadcast limit.
LOOKUP_ROW_BYTES = 16
SPANS_TYPE = "array<struct<start: int, stop: int>>"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, since each batch is buffered many times."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo `n_folds` equals `fold`. False for null ids."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value of bounded size to a literal via JSON, which the optimizer parses once."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return transform(array(value), body)[0]


def estimate_lookup_rows(materialized: DataFrame) -> int:
    """Estimate a materialized table's row count for the broadcast limit, counting a wide row as several rows."""
    return max(
        row_count(materialized), estimated_bytes(materialized) // LOOKUP_ROW_BYTES
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize `lookup` and broadcast join it if it fits the limit, otherwise use a salted shuffle join."""
    materialized = materialize(lookup)
    return skew_aware_join(
        facts, materialized, on, how, lookup_rows=estimate_lookup_rows(materialized)
    )


def find_duplicate_keys(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the keys that have more than one distinct value, with the minimum value as ``first``."""
    bounds = df.groupBy(key_col).agg(
        F.min(value_col).alias("first"), F.max(value_col).alias("last")
    )
    return bounds.filter(col("first") < col("last")).drop("last")


def merge_spans(spans: DataFrame, document_col: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` intervals into one ``spans`` array per `document_col` value."""
    window = Window.partitionBy(document_col).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("start") > prev_max_stop, lit(True)).cast("int")
    return (
        spans.withColumn("opens", is_new_span)
        .withColumn("run", F.sum("opens").over(window))
        .groupBy(document_col, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(document_col)
        .agg(
            sort_array(collect_list(struct("start", "stop")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
