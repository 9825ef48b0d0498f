"""Size thresholds at which operators switch between exact execution strategies."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

CONF_PREFIX = "spark.reelkin."


@dataclass(frozen=True)
class Limits:
    """Tuning thresholds that affect speed and memory usage, but never results.

    Each can be set in the session configuration as ``spark.reelkin.<field>``.

    Attributes:
        small_bytes: size below which a table cannot overload a task and needs no special handling.
        broadcast_rows: maximum row count for broadcasting a narrow table.
        task_rows: maximum rows of one key, group or block that a single task should hold.
        task_terms: number of multiplications per task in a sparse matrix product.
        prune_terms: minimum number of multiplications for a product to be worth pruning.
        prune_depth: number of top weights per key read by the first pruning pass.
        lookup_terms: cost of looking up one matrix entry with a join, measured in multiplications.
        cell_copies: replication threshold, in average tiles per matrix entry. Above it, a search is routed by
            norm bounds if that shuffles less data. Set to 0 to always route by norm bounds.
    """

    small_bytes: int = 8_000_000
    broadcast_rows: int = 1_000_000
    task_rows: int = 1_000_000
    task_terms: int = 200_000_000
    prune_terms: int = 20_000_000_000
    prune_depth: int = 128
    lookup_terms: int = 200
    cell_copies: int = 32

    @classmethod
    def of(cls, df: DataFrame) -> "Limits":
        """Read the limits from the DataFrame's session configuration."""
        conf = df.sparkSession.conf
        return cls(
            **{
                f.name: int(conf.get(CONF_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            }
        )


def parallelism(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return df.sparkSession.sparkContext.defaultParallelism


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to choose broadcast joins. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def are_small(*dfs: DataFrame) -> bool:
    """Return whether every DataFrame's estimated size is below `Limits.small_bytes`."""
    small_bytes = Limits.of(dfs[0]).small_bytes
    return all(estimated_bytes(df) < small_bytes for df in dfs)
