"""End-to-end pipeline tests with one synthetic case per stage, plus per-stage tests on edge-case rows."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from reelkin.sources.scratch import scratch_scope
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    write_corpus,
)
from tests.support import rows

ORIGINAL = generate_text(1, 200)
PASSAGE = generate_text(2, 60)
ITEM = generate_text(3, 20)
LONG = generate_text(4, 30_000)
# Each case is (doc_id, input text, expected output text or None if the document is dropped).
CASES = [
    (1, ORIGINAL, ORIGINAL),
    (1, ORIGINAL, None),
    (2, ORIGINAL.upper(), None),
    (3, replace_words(ORIGINAL, 40, 80, 120, 160), None),
    (4, generate_text(5, 200, "αβγδεζ"), None),
    (5, f"{generate_text(6, 90)} {PASSAGE}", f"{generate_text(6, 90)} {PASSAGE}"),
    (
        6,
        f"{generate_text(7, 40)} {PASSAGE} {generate_text(8, 40)}",
        f"{generate_text(7, 40)} {generate_text(8, 40)}",
    ),
    (7, PASSAGE, None),
    (8, f"{generate_text(9, 40)} {generate_text(3, 10).title()}", None),
    (8, generate_text(10, 40), generate_text(10, 40)),
    (9, LONG, LONG),
    (10, None, None),
    (11, "", None),
    (12, "12 34", None),
    (None, generate_text(11, 30), generate_text(11, 30)),
    (None, ITEM, None),
]


@pytest.fixture(scope="module")
def results(session, tmp_path_factory) -> list[pa.Table]:
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("planted"), [case[1] for case in CASES], [ITEM], []
    )
    table = pq.read_table(f"{corpus_dir}/documents.parquet").set_column(
        0, "doc_id", [[case[0] for case in CASES]]
    )
    for conflicting_column in ("key", "kept", "changed", "count", "ids"):
        table = table.append_column(conflicting_column, table["text"])
    pq.write_table(table, f"{corpus_dir}/documents.parquet")

    def run_pipeline(data_dir: str) -> pa.Table:
        with scratch_scope(session):
            return corpus_pipeline.run(session, data_dir).toArrow()

    with ThreadPoolExecutor(2) as pool:
        return list(
            pool.map(
                run_pipeline,
                [
                    corpus_dir,
                    write_corpus(tmp_path_factory.mktemp("empty"), [], [], []),
                ],
            )
        )


def test_pipeline_applies_every_stage_and_keeps_clean_documents(results, expected_ids):
    expected = [
        (doc_id, expected_ids(output_text), True)
        for doc_id, _, output_text in CASES
        if output_text
    ]
    assert rows(results[0].drop_columns("n_tokens")) == [expected[-1], *expected[:-1]]


def test_empty_corpus_produces_empty_output(results):
    assert (len(results[1]), results[1].column_names) == (
        0,
        ["doc_id", "n_tokens", "ids", "lossless"],
    )


def test_each_stage_handles_edge_case_rows_in_isolation(session, tmp_path):
    data_dir = write_corpus(tmp_path, [], ["one", None], [])
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "Hi")]
    docs = documents(session, input_rows).withColumns(
        dict.fromkeys(["key", "kept", "changed", "ids"], lit(1))
    )
    docs = docs.selectExpr(
        "*", "string(null) as lang", "string(null) as source", "bigint(null) as n_chars"
    )
    dropped_ids = {
        "language_id": [0, 0, 1, 2, 5, 12],
        "near_dedup": [0, 4, 11],
        "substring_dedup": [11],
        "decontamination": [3, 4, 9],
        "byte_bpe": [],
    }

    def run_stage(stage) -> pa.Table:
        with scratch_scope(session):
            return stage(session, docs, data_dir).toArrow()

    names, stages = zip(*corpus_pipeline.STAGES)
    with ThreadPoolExecutor(len(stages)) as pool:
        for name, result in zip(names, pool.map(run_stage, stages)):
            assert Counter(result["doc_id"].to_pylist() + dropped_ids[name]) == Counter(
                doc_id for doc_id, _ in input_rows
            ), name
            assert name == names[-1] or result.column_names == corpus_pipeline.COLUMNS
