"""Read bulk exports of plays: ``.npz`` files whose arrays hold a user ID and an item ID per row.

Archives are decoded in parallel and streamed in chunks of rows, so a task only holds the whole file
in compressed form. Only array headers and raw integers are read; nothing is ever unpickled.
"""

import io
import math
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from reelkin.errors import BadInputError
from reelkin.functions.paths import name_on_disk, unescaped
from reelkin.sources.files import SharedPath, list_input_files

CHUNK_ROWS = 1 << 16
DECODED_SCHEMA = "file_name string, array_name string, status string, row_no bigint, user_id bigint, item_id bigint"


@dataclass(frozen=True)
class _ArrayHeader:
    """The header of a ``.npy`` archive member and the byte `offset` of its data."""

    archive: zipfile.ZipFile
    member: str
    shape: tuple[int, ...]
    column_major: bool
    dtype: np.dtype
    offset: int

    def values(self, start: int, count: int, chunk_size: int) -> Iterator[np.ndarray]:
        with self.archive.open(self.member) as stream:
            stream.seek(self.offset + start * self.dtype.itemsize)
            for num_read in range(0, count, chunk_size):
                yield np.frombuffer(
                    stream.read(
                        min(chunk_size, count - num_read) * self.dtype.itemsize
                    ),
                    self.dtype,
                )

    def status(self) -> str:
        if self.dtype.kind not in "iu":
            return "bad_type"
        if not np.can_cast(self.dtype, np.int64):
            chunks = self.values(0, math.prod(self.shape), CHUNK_ROWS)
            if any(chunk.max() > np.iinfo(np.int64).max for chunk in chunks):
                return "bad_type"
        return "ok" if len(self.shape) == 2 and self.shape[1] == 2 else "bad_shape"

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        num_rows = self.shape[0]
        if self.column_major:
            return zip(
                self.values(0, num_rows, CHUNK_ROWS),
                self.values(num_rows, num_rows, CHUNK_ROWS),
            )
        return (
            (chunk[0::2], chunk[1::2])
            for chunk in self.values(0, 2 * num_rows, 2 * CHUNK_ROWS)
        )


def _iter_validated_arrays(content: bytes) -> Iterator[_ArrayHeader]:
    """Yield an archive's array headers, reading each member in full to verify its length and checksum."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    for member in dict.fromkeys(archive.namelist()):
        with archive.open(member) as stream:
            array = None
            if member.endswith(".npy"):
                read_header = (
                    npy.read_array_header_1_0
                    if npy.read_magic(stream)[0] == 1
                    else npy.read_array_header_2_0
                )
                array = _ArrayHeader(
                    archive, member, *read_header(stream), stream.tell()
                )
            num_bytes = sum(map(len, iter(lambda: stream.read(1 << 20), b"")))
        if array is not None:
            is_truncated = (
                not array.dtype.hasobject
                and num_bytes < math.prod(array.shape) * array.dtype.itemsize
            )
            if is_truncated or min(array.shape, default=0) < 0:
                raise ValueError(
                    f"{member} does not hold the values that its header announces"
                )
            yield array


def _decode_file(file_name: str, content: bytes | None) -> Iterator[pa.RecordBatch]:
    def build_batch(
        array_name: str, status: str, *int_columns: np.ndarray
    ) -> pa.RecordBatch:
        columns = [pa.array(column.astype(np.int64)) for column in int_columns] or [
            pa.nulls(1, pa.int64())
        ] * 3
        labels = [
            pa.repeat(label, len(columns[0]))
            for label in (file_name, array_name, status)
        ]
        return pa.record_batch(
            labels + columns,
            names=[field.split()[0] for field in DECODED_SCHEMA.split(",")],
        )

    try:
        arrays = list(_iter_validated_arrays(content))
    except MemoryError:
        raise
    except Exception:
        # Corrupt files raise many unrelated exception types from the zip, codec and header readers.
        arrays = []
    if not arrays:
        yield build_batch("", "hidden" if content is None else "unreadable")
    for array in arrays:
        name, status = array.member.removesuffix(".npy"), array.status()
        yield build_batch(name, status)
        for chunk_no, (user_ids, item_ids) in enumerate(
            array.pairs() if status == "ok" else ()
        ):
            yield build_batch(
                name,
                status,
                np.arange(len(user_ids)) + chunk_no * CHUNK_ROWS + 1,
                user_ids,
                item_ids,
            )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file_name"], batch["content"]):
            yield from _decode_file(file_name.as_py(), content.as_py())


def decode_archives(files: DataFrame) -> DataFrame:
    """Decode ``(file_name, content)`` rows into a DataFrame with `DECODED_SCHEMA`.

    Each array and each unreadable file produces one status row with a null ``row_no``: ``ok``,
    ``bad_type``, ``bad_shape`` or ``unreadable``. Valid arrays also produce one row per play.
    Files with null content get the status ``hidden``.
    """
    return files.select("file_name", "content").mapInArrow(
        _decode_batches, DECODED_SCHEMA
    )


def read_archives(
    spark: SparkSession, path: str, *, escaped_names: bool = False
) -> DataFrame:
    """Read a file, or every file in a directory, as ``(file_name, content)``.

    Spark skips files whose names start with ``_`` or ``.``. These archives are returned with null content so they
    still get reported. `escaped_names` reverses the file name escaping of `restore.restore_archive_files`.
    """
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        raise BadInputError(f"there are no archives at {path}") from error
    scanned = files.select(
        name_on_disk("_metadata.file_path").alias("file_name"), "content"
    )
    # Spark lists empty files but does not scan them. Add them back so they are reported like other corrupt files.
    listed = list_input_files(files).select(
        name_on_disk("uri").alias("file_name"), lit(b"")
    )
    result = scanned.union(
        listed.join(scanned.select("file_name"), "file_name", "left_anti")
    )
    if hidden := SharedPath(spark, path).hidden_names(".npz"):
        result = result.union(
            spark.createDataFrame(pa.table({"file_name": hidden})).withColumn(
                "content", lit(None)
            )
        )
    return (
        result.withColumn("file_name", unescaped(col("file_name")))
        if escaped_names
        else result
    )


def extract_archive_plays(decoded: DataFrame) -> DataFrame:
    """Return ``(file_name, array_name, row_no, user_id, item_id)`` for every row of the valid arrays."""
    return decoded.filter(col("row_no").isNotNull()).drop("status")


def archive_rejects(decoded: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return ``(file_name, array_name, status)`` for each invalid array and unreadable file.

    Raises:
        BadInputError: if `strict` is set and there are any rejects. The message lists the first few.
    """
    rejects = decoded.filter("status != 'ok'").select(
        "file_name", "array_name", "status"
    )
    if strict and (examples := rejects.orderBy("file_name", "array_name").take(10)):
        details = ", ".join(
            f"{row.file_name}[{row.array_name}] is {row.status}" for row in examples
        )
        raise BadInputError(
            f"{rejects.count()} arrays or files cannot be converted: {details}"
        )
    return rejects


def summarize_archives(decoded: DataFrame) -> DataFrame:
    """Return ``(file_name, array_name, status, n_pairs, n_users)``, with counts for valid arrays only."""
    valid = col("status") == "ok"
    return decoded.groupBy("file_name", "array_name", "status").agg(
        when(valid, F.count("row_no")).alias("n_pairs"),
        when(valid, count_distinct("user_id")).alias("n_users"),
    )
