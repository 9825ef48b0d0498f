"""Feature hashing, deterministic pseudo-random values and DataFrame digests."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

NUM_BUCKETS = 10_000
SEED = 42


def hash_bucket(item_col: str, num_buckets: int | Column = NUM_BUCKETS) -> Column:
    """Return the feature bucket of an item id, matching Spark ML's ``HashingTF``.

    Murmur3 depends on the width of its input, so ids are always hashed as 64-bit integers.
    """
    return pmod(F.hash(col(item_col).cast("long")), lit(num_buckets))


def shuffle_key(user_col: str, seed: int = SEED) -> Column:
    """Return a pseudo-random sort key for users that is reproducible in any engine for a given seed."""
    return md5(concat(lit(f"{seed}:"), col(user_col).cast("string")))


def hash_shard(num_shards: int | Column, *columns: str | Column) -> Column:
    """Hash the columns to a shard id in ``[0, num_shards)`` that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(num_shards)).cast("int")


def uniform(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def content_digest(*dfs: DataFrame) -> str:
    """Return a digest of the DataFrames' rows, including duplicates, independent of row order and storage location."""
    totals = []
    for df in dfs:
        # xxhash64 skips nulls, so add a null flag per column to capture their positions.
        hash_inputs = [
            expr for name in df.columns for expr in (df[name].isNull(), df[name])
        ]
        hash_sums = (
            F.sum(xxhash64(lit(salt), *hash_inputs).cast("decimal(28, 0)"))
            for salt in (0, 1)
        )
        totals += map(str, df.agg(count("*"), *hash_sums).first())
    return hashlib.sha256(" ".join(totals).encode()).hexdigest()[:32]
