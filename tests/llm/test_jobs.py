"""Test every corpus job on generated, edge-case and empty tables against SQL, pure Python or held-out labels."""

import hashlib
import math
import struct
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pandas as pd
import pytest

from reelkin.errors import SettingsError
from reelkin.llm import jobs, jobs_sql
from reelkin.sources.scratch import scratch_scope
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, query, words, write_corpus
from tests.support import assert_tables_equal

JOBS = [
    jobs.shard_documents,
    jobs.bpe_round_trip,
    jobs.lattice_scores,
    jobs.document_languages,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.quality_scores,
    jobs.license_scan,
    jobs.benchmark_overlap,
    jobs.rule_verdicts,
]
parametrize_nonempty_tables = pytest.mark.parametrize("tables", ["generated", "odd"])


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    benchmark_texts = [
        None,
        "",
        "?!",
        "ONE",
        "b, c; a",
        "ÉCOLE École",
        *[generate_text(2, 14)] * 6,
    ]
    return {
        "generated": str(data_root / "sf0.01"),
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"),
            EDGE_CASE_TEXTS,
            benchmark_texts,
            [0, 0, None, 1, 1, 0, 1],
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), [], [], []),
    }


@pytest.fixture(scope="module")
def results(session, folders):
    """Return a cached function that runs a job on every dataset, concurrently because small jobs leave cores idle."""

    def run_job(job, data_dir: str):
        with scratch_scope(session):
            return job(session, data_dir).toArrow().sort_by("doc_id")

    @cache
    def get_results(job):
        with ThreadPoolExecutor(len(folders)) as pool:
            return dict(
                zip(
                    folders,
                    pool.map(lambda data_dir: run_job(job, data_dir), folders.values()),
                )
            )

    return get_results


@pytest.fixture(scope="module")
def described(results, folders):
    """Return a function that joins a job's result to each document's input text (``given``), ``lang`` and ``label``."""

    def join_with_inputs(job, tables: str = "generated") -> pd.DataFrame:
        columns = "doc_id, coalesce(text, '') AS given, lang, quality AS label"
        inputs = query(
            folders[tables],
            f"SELECT {columns} FROM documents LEFT JOIN labels USING (doc_id)",
        )
        return results(job)[tables].to_pandas().merge(inputs.to_pandas(), on="doc_id")

    return join_with_inputs


def compute_fold_ids(df: pd.DataFrame, num_folds: int) -> pd.Series:
    return df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_row_per_document(results, folders, job):
    for tables, data_dir in folders.items():
        assert results(job)[tables]["doc_id"].equals(
            query(data_dir, "SELECT doc_id FROM documents ORDER BY 1")[0]
        )


@parametrize_nonempty_tables
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicates, "NEAR_DUPLICATES"),
        (jobs.benchmark_overlap, "BENCHMARK_OVERLAP"),
        (jobs.rule_verdicts, "RULE_SIGNALS"),
    ],
)
def test_job_matches_reference_sql(results, folders, job, statement, tables):
    expected = query(folders[tables], getattr(jobs_sql, statement))
    assert_tables_equal(
        results(job)[tables].select(range(expected.num_columns)), expected
    )


@parametrize_nonempty_tables
def test_shards_are_balanced_with_contiguous_slots(described, tables):
    result = described(jobs.shard_documents, tables)
    text_bytes = result.given.map(str.encode)
    assert (result["size"] == text_bytes.map(len) + 16).all() and (
        result.text_crc32 == text_bytes.map(zlib.crc32)
    ).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard").slot
    )
    shard_sizes = result.groupby("shard")["size"].sum().reindex(range(40), fill_value=0)
    assert shard_sizes.sum() == result["size"].sum()
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= result["size"].max()


@parametrize_nonempty_tables
def test_token_ids_match_reference_encoder(described, expected_ids, tables):
    for row in described(jobs.bpe_round_trip, tables).itertuples():
        token_ids = expected_ids(row.given)
        assert row.n_tokens == len(token_ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(row.given.encode()).hexdigest()


@parametrize_nonempty_tables
def test_base_scores_match_smoothed_unigram_model(described, tables):
    result = described(jobs.lattice_scores, tables)
    assert (result.held_out == (compute_fold_ids(result, 7) == 2)).all()
    tokens = result.given.map(lambda text: [*words(text), None])
    train_counts = Counter(
        token for doc_tokens in tokens[~result.held_out] for token in doc_tokens
    )
    smoothed_total = train_counts.total() + len(train_counts) + 1
    assert (result.train_tokens == train_counts.total()).all()
    for row, doc_tokens in zip(result.itertuples(), tokens):
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in train_counts for token in doc_tokens),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((train_counts[token] + 1) / smoothed_total)
                for token in doc_tokens
            )
        )
        assert -math.inf < row.score < 0


def test_held_out_prose_has_higher_likelihood_than_low_quality_text(described):
    result = described(jobs.lattice_scores).query("held_out")
    median_score_per_char = (
        (result.score / result.given.str.len()).groupby(result.label).median()
    )
    assert median_score_per_char[1] > median_score_per_char[0]


def test_identifies_languages_of_held_out_documents(described):
    result = described(jobs.document_languages)
    assert (
        result.held_out == (compute_fold_ids(result, 5) == 0)
    ).all() and result.score.between(0, 1).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98
    edge_case_result = described(jobs.document_languages, "odd")
    assert list(edge_case_result.lang_pred) == [
        "xx" if any(map(str.isalpha, text)) else "und"
        for text in edge_case_result.given
    ]


def test_predicts_quality_of_held_out_documents(described):
    result = described(jobs.quality_scores)
    assert (result.held_out == (compute_fold_ids(result, 4) == 2)).all() and (
        result.predicted == (result.score >= 0.7)
    ).all()
    assert (result.predicted == result.label)[result.held_out].groupby(
        result.label
    ).mean().min() >= 0.9
    assert described(jobs.quality_scores, "odd").score.between(0, 1).all()


def test_rule_based_filter_agrees_with_unseen_labels(described):
    result = described(jobs.rule_verdicts)
    assert not result.kept[result.base_failed].any()
    assert (result.kept == result.label)[~result.base_failed].groupby(
        result.label
    ).mean().min() >= 0.98


@parametrize_nonempty_tables
def test_removes_all_long_passages_seen_in_earlier_documents(described, tables):
    first_doc_by_ngram = {}
    for row in described(jobs.repeated_passages, tables).itertuples():
        doc_words = words(row.given)
        removed_positions = {
            position
            for span in row.removed_spans
            for position in range(span["start"], span["stop"])
        }
        for start in range(len(doc_words) - 49):
            if (
                first_doc_by_ngram.setdefault(
                    hash(tuple(doc_words[start : start + 50])), row.doc_id
                )
                < row.doc_id
            ):
                assert removed_positions.issuperset(range(start, start + 50))
        remaining_text = "" if pd.isna(row.text) else row.text
        assert words(remaining_text) == [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]
        assert (row.removed_words, row.changed) == (
            len(removed_positions),
            remaining_text != row.given,
        )


def test_license_scan_flags_exactly_the_documents_with_license_notices(described):
    result = described(jobs.license_scan)
    assert (
        result.license.notna() == result.given.str.contains("License|rights reserved")
    ).all()
    assert result.license.nunique() == 5


def test_unset_tokenizer_dir_raises_settings_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(SettingsError, match="TOKENIZER_DIR"):
        jobs.tokenizer_file(jobs.RANK_FILE)
