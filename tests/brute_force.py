"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import io
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq


def bucket(item: int, size: int = 10_000) -> int:
    """Return the signed Murmur3 x86-32 hash (seed 42) of the little-endian 64-bit id, modulo `size`."""
    mask, state = 0xFFFFFFFF, 42

    def rotate_left(word: int, bits: int) -> int:
        return (word << bits | word >> 32 - bits) & mask

    for word in struct.unpack("<II", struct.pack("<q", item)):
        state ^= rotate_left(word * 0xCC9E2D51 & mask, 15) * 0x1B873593 & mask
        state = rotate_left(state, 13) * 5 + 0xE6546B64 & mask
    state ^= 8
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return (state - (state >> 31 << 32)) % size


def load_archive_arrays(
    data_dir: str | Path,
) -> list[tuple[str, str, str, list[list[int]]]]:
    """Read the archives in `data_dir` with `np.load` and return ``(file, array, status, pairs)`` records."""
    records = []
    for row in pq.read_table(f"{data_dir}/watch_archives.parquet").to_pylist():
        try:
            archive = np.load(io.BytesIO(row["content"]))
        except Exception:
            records.append((row["file_name"], "", "unreadable", []))
            continue
        for name in archive.files:
            try:
                array = archive[name]
            except ValueError:
                array = np.array(None)
            if array.dtype.kind not in "iu" or int(array.max(initial=0)) >= 2**63:
                status = "bad_type"
            else:
                status = "ok" if array.shape[1:] == (2,) else "bad_shape"
            records.append(
                (
                    row["file_name"],
                    name,
                    status,
                    array.tolist() if status == "ok" else [],
                )
            )
    return records


def load_archive_plays(data_dir: str | Path) -> pa.Table:
    pairs = np.array(
        [pair for *_, pairs in load_archive_arrays(data_dir) for pair in pairs],
        np.int64,
    ).reshape(-1, 2)
    return pa.table({"user_id": pairs[:, 0].copy(), "item_id": pairs[:, 1].copy()})


class Matrix:
    """A dense matrix built from a table of coordinate (COO) entries, with sorted row and column ids."""

    def __init__(self, cells: pa.Table, row: str, column: str, value: str):
        self.rows, row_indices = np.unique(cells[row].to_numpy(), return_inverse=True)
        self.columns, column_indices = np.unique(
            cells[column].to_numpy(), return_inverse=True
        )
        self.values = np.zeros((len(self.rows), len(self.columns)))
        np.add.at(self.values, (row_indices, column_indices), cells[value].to_numpy())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
