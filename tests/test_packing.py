"""Tests for the shuffle size and per-task memory usage of packed blocks."""

from unittest.mock import patch

import pyarrow as pa

from reelkin.operators import blocks
from tests.shuffles import track_shuffle_bytes
from tests.support import assert_tables_equal


def plays(spark, num_rows: int):
    columns = (
        "id div 50 as id",
        "id % 50 as key",
        "1d as weight",
        "int(id div 50 % 8) as block",
    )
    return spark.range(num_rows, numPartitions=2).selectExpr(*columns)


def test_entries_are_packed_before_shuffle(spark):
    entries = plays(spark, 200_000)
    get_shuffle_bytes = track_shuffle_bytes(spark)
    with patch.object(blocks, "CHUNK_BYTES", 1_000_000, create=True):
        packed_df = blocks.packed_blocks(entries, 8, 2, lambda block: block)
    assert_tables_equal(
        pa.concat_tables(blocks.deserialize_blocks(packed_df.toArrow())), entries
    )
    assert get_shuffle_bytes() < 200_000


def test_band_is_deserialized_one_block_at_a_time(spark):
    band = blocks.packed_blocks(
        plays(spark, 200_000), 8, 1, lambda block: block
    ).toArrow()
    baseline_bytes = pa.total_allocated_bytes()
    for block in blocks.deserialize_blocks(band):
        assert (
            band.nbytes + pa.total_allocated_bytes() - baseline_bytes < 3 * block.nbytes
        )
