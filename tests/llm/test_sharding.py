"""Tests for sharding skewed records and writing the shard files."""

from unittest.mock import patch

from pyspark.sql.functions import col, spark_partition_id

from reelkin.llm import sharding
from tests.support import rows


def shard(records, num_shards: int):
    return sharding.assign_shards(
        records, num_shards, size=col("size"), key=col("key"), tie=col("id")
    )


def test_splits_hot_key_and_keeps_small_groups_in_one_shard(spark):
    records = spark.range(6_000).selectExpr(
        "id", "if(id % 3 = 0, null, id div 6) as key", "20 + id % 90 as size"
    )
    # A sample this small leaves oversized ranges, which further sampling rounds must split.
    with patch.object(sharding, "SAMPLES_PER_RANGE", 1):
        result = shard(records, 12).withColumn("task", spark_partition_id()).toArrow()
    assignments = result.to_pandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 12
        and (sizes / sizes.mean() - 1).abs().max() <= sharding.WHOLE_GROUP_SHARE
    )
    assert assignments.groupby("task").size().max() <= 2.2 * 6_000 / 12
    assert assignments[assignments.key.isna()].shard.nunique() >= 4
    assert (assignments.groupby("key").shard.nunique() == 1).all()
    assert rows(shard(records.repartition(5), 12)) == rows(result.drop_columns("task"))


def test_duplicate_rows_are_distributed_evenly_and_written_in_order(spark, tmp_path):
    sharding.write_shards(
        shard(spark.range(90).selectExpr("1 as id", "1 as key", "7 as size"), 3),
        f"{tmp_path}/out",
    )
    written_df = spark.read.parquet(f"{tmp_path}/out")
    assert rows(written_df.select("shard", "slot")) == [
        (shard_id, slot) for shard_id in range(3) for slot in range(30)
    ]
    for file in written_df.inputFiles():
        slots = [row.slot for row in spark.read.parquet(file).collect()]
        assert slots == list(range(slots[0], slots[-1] + 1))
