"""Synthetic test documents and pure Python reference implementations of the operators."""

import random
import re
import string
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, alphabet: str = "aeinorst") -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: object = "x") -> str:
    """Replace the words at `positions` with placeholders tagged with `mark`."""
    return " ".join(
        f"new{mark}at{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "oNE",
    "12 34 !!",
    "ÉCOLE école École\xa0x İı ß \x00 \x1c\x85 世界 \U0001f600 it's <|endoftext|> <unk> \N{LOWER ONE EIGHTH BLOCK}",
    "a b c\na b c\n\n \na b c \r\n",
    "w" * 3_000,
    generate_text(1, 30_000),
    generate_text(2, 80),
    generate_text(2, 80),
    None,
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their list index as `doc_id`."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    ids = pa.array([pair[0] for pair in pairs], pa.int64())
    texts = pa.array([pair[1] for pair in pairs], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def write_corpus(
    data_dir: Path,
    texts: list[str | None],
    benchmark_texts: list[str | None],
    labels: list[int | None],
) -> str:
    """Write the documents, benchmark and labels tables as Parquet, with ids starting at 0, and return the directory."""
    ids = pa.array(range(len(texts)), pa.int64())
    string_type = pa.string()
    tables = {
        "documents": {
            "doc_id": ids,
            "text": pa.array(texts, string_type),
            "lang": pa.array(
                ["xx" if doc_id % 4 else None for doc_id in range(len(texts))],
                string_type,
            ),
            "source": pa.nulls(len(texts), string_type),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
            "text": pa.array(benchmark_texts, string_type),
        },
        "labels": {
            "doc_id": ids[: len(labels)],
            "quality": pa.array(labels, pa.int32()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "labels"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWERCASE_TABLE))


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    tokens = words(text)
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size, 0) + 1)
    } - {()}


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def find_jaccard_components(sets: dict) -> dict:
    """Find connected components, with an edge between any two sets whose Jaccard similarity is at least 0.8."""
    pairs = combinations(sets, 2)
    return find_connected_components(
        sets,
        (
            (a, b)
            for a, b in pairs
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0
        ),
    )
