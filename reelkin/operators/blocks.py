"""Process every pair of partitions from two tables without writing replicated rows.

Replicating a row to each task that needs it writes every copy to disk. Instead, both tables are shuffled once,
and a cross join of their partitions lets each task fetch the two partitions it needs.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from reelkin.operators.skew import group_by_task

# Maximum blocks per band, the group of blocks from one side that a task processes.
BAND_BLOCKS = 8
# Bytes of input a task buffers before serializing the rows by block.
CHUNK_BYTES = 32 << 20


def band_count(blocks: int, tasks_per_band: int, cores: int) -> int:
    """Return the number of bands to split `blocks` into, given that each band produces `tasks_per_band` tasks."""
    return min(blocks, math.ceil(max(blocks / BAND_BLOCKS, cores / tasks_per_band, 2)))


def _serialize_table(table: pa.Table, compress: bool = True) -> bytes:
    options = pa.ipc.IpcWriteOptions(
        compression="zstd" if compress else None, use_threads=False
    )
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), table.schema, options=options
    ) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_blocks(blocks: pa.Table) -> Iterator[pa.Table]:
    """Lazily deserialize each value in the ``packed`` column into an Arrow table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return (
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in blocks["packed"]
    )


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of about `CHUNK_BYTES` each."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def serialize_blocks(rows: DataFrame, compress: bool = True) -> DataFrame:
    """Serialize each block's rows map-side into Arrow payloads of bounded size, returning ``(block, packed)``.

    A subsequent shuffle buffers, writes and sorts a few compact rows instead of many small ones.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ordered = chunk.take(pc.sort_indices(chunk["block"]))
            blocks = ordered["block"].to_numpy().astype(np.int32)
            offsets = np.flatnonzero(np.diff(blocks, prepend=-1))
            payloads = [
                _serialize_table(ordered[start:end], compress)
                for start, end in pairwise([*offsets, len(blocks)])
            ]
            yield pa.record_batch({"block": blocks[offsets], "packed": payloads})

    return rows.mapInArrow(serialize_partition, "block int, packed binary")


def map_blocks(
    rows: DataFrame,
    blocks: int,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
    compress: bool = True,
) -> DataFrame:
    """Apply `work` to the rows of each ``block``. Blocks are numbered from 0, and each must fit in task memory."""

    def process_block(serialized: pa.Table) -> pa.Table:
        return work(pa.concat_tables(deserialize_blocks(serialized)).combine_chunks())

    return group_by_task(
        serialize_blocks(rows, compress), col("block"), blocks
    ).applyInArrow(process_block, schema)


def packed_blocks(
    rows: DataFrame, blocks: int, parts: int, arrange: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply `arrange` to each ``block`` of `rows` and serialize the result into one ``(part, packed)`` row."""

    def serialize_block(block: pa.Table) -> pa.Table:
        partition_id = pa.array([block["block"][0].as_py() % parts], pa.int32())
        return pa.table(
            {
                "part": partition_id,
                "packed": [_serialize_table(arrange(block).combine_chunks())],
            }
        )

    return map_blocks(rows, blocks, serialize_block, "part int, packed binary")


def each_with_each(
    first: DataFrame,
    second: DataFrame,
    parts: tuple[int, int],
    combine: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `combine` to every pair of partitions from `first` and `second`, using one task per pair.

    Args:
        second: a table with only a few rows per partition, such as the output of `packed_blocks`.
        parts: the partition count of each table. Partitions are numbered from 0 by ``part`` and may be empty.
    """

    def process_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Reused workers would otherwise retain memory freed by earlier tasks while loading these partitions.
        pa.default_memory_pool().release_unused()
        batches_by_side = {"first": [], "second": []}
        pair_ids = set()
        for batch in batches:
            pair_ids.update(pc.unique(batch["pair"]).to_pylist())
            for side, side_batches in batches_by_side.items():
                if len(rows := batch[side].drop_null()):
                    side_batches.append(pa.RecordBatch.from_struct_array(rows))
        if len(pair_ids) > 1:
            raise RuntimeError(
                "the cross join did not give each pair of parts a task of its own"
            )
        if all(batches_by_side.values()):
            yield from combine(*map(pa.Table.from_batches, batches_by_side.values()))

    # Each partition has one placeholder row. Rows join only to the other side's placeholder, so a task sees each once.
    joined = _with_placeholder_rows(first, parts[0], "first").join(
        _with_placeholder_rows(second, parts[1], "second").hint("shuffle_replicate_nl"),
        col("first").isNull().cast("int") + col("second").isNull().cast("int") == 1,
        "cross",
    )
    pair_id = col("first_part").cast("long") * parts[1] + col("second_part")
    return joined.select(pair_id.alias("pair"), "first", "second").mapInArrow(
        process_pair, schema
    )


def _with_placeholder_rows(rows: DataFrame, parts: int, side: str) -> DataFrame:
    nested = rows.select("part", struct(*rows.drop("part").columns).alias(side))
    placeholders = rows.sparkSession.range(parts, numPartitions=1).selectExpr(
        "int(id) as part"
    )
    partitioned = nested.unionByName(
        placeholders, allowMissingColumns=True
    ).repartitionById(parts, "part")
    return partitioned.withColumnRenamed("part", f"{side}_part")
