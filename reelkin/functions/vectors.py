"""Expressions for vectors stored as structs with Spark ML's sparse and dense vector schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    hypot,
    lit,
    struct,
    transform,
    when,
)

VECTOR_TYPE = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
SPARSE = 0


def sparse_vector(size: int, indices_col: str, values_col: str) -> Column:
    """Build a sparse vector from parallel arrays of ascending indices and their values."""
    return struct(
        lit(SPARSE).cast("tinyint").alias("type"),
        lit(size).alias("size"),
        col(indices_col).alias("indices"),
        col(values_col).cast("array<double>").alias("values"),
    )


def vector_cells(vector_col: str) -> Column:
    """Return a vector's stored entries as an array of ``(bucket, value)``, including explicit zeros."""
    vector = col(vector_col)
    dense_indices = transform(vector["values"], lambda _, i: i)
    buckets = when(vector["type"] == SPARSE, vector["indices"]).otherwise(dense_indices)
    return arrays_zip(buckets.alias("bucket"), vector["values"].alias("value"))


def euclidean_norm(values_col: str) -> Column:
    """Return the L2 norm of an array of doubles, using ``hypot`` to avoid underflow and overflow."""
    return aggregate(values_col, lit(0.0), lambda norm, value: hypot(norm, value))


def count_nonzero(values_col: str) -> Column:
    """Count the non-zero elements of an array."""
    return F.size(F.filter(values_col, lambda value: value != 0)).cast("long")
