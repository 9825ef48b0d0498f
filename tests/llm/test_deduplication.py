"""Test near-duplicate grouping and passage deduplication against brute force, including large-input code paths."""

import random
from itertools import pairwise
from textwrap import fill
from unittest.mock import patch

import numpy as np
import pytest

from reelkin.llm import linking
from reelkin.llm.batches import mix
from reelkin.llm.components import connected_components
from reelkin.llm.minhash import SimilarityConfig, compute_signatures
from reelkin.llm.near_copies import group_near_duplicates
from reelkin.llm.passages import deduplicate_passages
from tests.llm.support import (
    find_connected_components,
    documents,
    replace_words,
    generate_text,
    shingles,
    find_jaccard_components,
)
from tests.support import INT64_MAX, INT64_MIN, rows


def expected_groups(texts: list[str], shingle_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in enumerate(texts)
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_jaccard_components(shingle_sets).items()
    ]


def test_minhash_and_band_collision_rates_match_jaccard_similarity():
    hashes = mix(np.arange(1, 100_001, dtype=np.uint64)).reshape(1_000, 100)
    signatures_a, signatures_b = (
        compute_signatures(sets.ravel(), np.arange(1_000) * 90, 200)
        for sets in (hashes[:, :90], hashes[:, 10:])
    )
    assert (signatures_a == signatures_b).mean() == pytest.approx(0.8, abs=0.005)
    shared_bands = (
        (signatures_a == signatures_b).reshape(40, 5, -1).all(axis=1).sum(axis=0)
    )
    assert shared_bands.mean() == pytest.approx(40 * 0.8**5, rel=0.03)
    assert shared_bands.var() < 1.2 * 40 * 0.8**5 * (1 - 0.8**5)


def test_band_count_is_derived_from_miss_rate():
    assert (
        SimilarityConfig().bands,
        SimilarityConfig(band_rows=4, miss_rate=1e-4).bands,
    ) == (41, 18)
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_connected_components_of_chain_and_star_graphs_with_small_tasks(spark, limits):
    limits(task_rows=100)
    chain = [INT64_MAX, *random.Random(0).sample(range(200), 200), INT64_MIN]
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert rows(result) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_match_brute_force_near_similarity_threshold(spark, limits):
    limits(task_rows=60_000)
    rng = random.Random(0)
    template = generate_text(1, 120)
    texts = [
        replace_words(template, *rng.sample(range(120), rng.randint(2, 4)), mark=n)
        for n in range(150)
    ]
    source_words = generate_text(2, 400).split()
    texts += [
        " ".join(source_words[start : start + 93])
        for start in rng.sample(range(0, 200, 10), 20)
    ]
    texts += [
        " ".join(source_words[201:294]),
        "a b c d a b c d",
        "A b c d a b c d a",
        "a b",
        "A\tB",
        "b a",
        "",
        " ",
    ]
    with patch.object(
        linking, "_links_in_tiles", wraps=linking._links_in_tiles
    ) as tiling_spy:
        result = rows(
            group_near_duplicates(
                documents(spark, texts), SimilarityConfig(shingle_words=4)
            )
        )
    assert tiling_spy.called and result == expected_groups(texts, 4)
    assert {row[2] for row in result[150:171]} == {150, 170}


def test_skewed_group_and_shared_passage_need_no_tiling_or_broadcast(spark, limits):
    limits(broadcast_rows=0, task_rows=500)
    original = generate_text(1, 150)
    passage = generate_text(2, 90)
    texts = [original] * 600 + [
        replace_words(original, n % 150, mark=n) for n in range(100)
    ]
    texts += [f"{passage} {generate_text(100 + n, 30)}" for n in range(100)]
    with patch.object(linking, "_links_in_tiles") as tiling_mock:
        result = rows(
            group_near_duplicates(documents(spark, texts)).select(
                "doc_id", "component_id"
            )
        )
    assert not tiling_mock.called and result == [
        (doc_id, 0 if doc_id < 700 else doc_id) for doc_id in range(800)
    ]


def test_removes_duplicate_passages_from_later_documents_only(spark):
    shared_words = generate_text(1, 70).split()
    paragraph = generate_text(2, 100)
    unique_texts = [generate_text(10 + n, 60) for n in range(12)]
    passage = " ".join(shared_words[:50])
    reformatted_passage = (
        " ".join(shared_words[:20]).upper() + "\n" + " ".join(shared_words[20:50])
    )
    cases = [
        (f"{unique_texts[0]} {passage} {unique_texts[1]}\n{paragraph}", None),
        (
            f"{unique_texts[2]} {passage} {unique_texts[3]}",
            f"{unique_texts[2]} {unique_texts[3]}",
        ),
        (
            f"{unique_texts[4]} {reformatted_passage} {unique_texts[5]}\n",
            f"{unique_texts[4]}\n{unique_texts[5]}\n",
        ),
        (f"{unique_texts[6]} {' '.join(shared_words[1:50])} end", None),
        # The edits leave no exact 50-word match, so only shingle similarity detects this duplicate.
        (
            f"Title\n{replace_words(paragraph, 33, 66)}\n{unique_texts[7]}",
            f"Title\n{unique_texts[7]}",
        ),
        (replace_words(paragraph, 20, 45, 70, 95), None),
        (f"{unique_texts[8]}\n{unique_texts[8]}", None),
        # The first document contains only part of this passage, so the next case is its first full occurrence.
        (f"{unique_texts[9]} {' '.join(shared_words[10:])}", None),
        (f"{' '.join(shared_words[10:])}  {unique_texts[10]}", unique_texts[10]),
        (f" {passage}\n", ""),
    ]
    result = (
        deduplicate_passages(documents(spark, [text for text, _ in cases]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        text if expected is None else expected for text, expected in cases
    ]
    assert [row.removed_paragraphs for row in result] == [0, 0, 0, 0, 1, 0, 0, 0, 0, 0]
    assert [tuple(span) for span in result[2].removed_spans] == [(60, 110)]


def test_removes_line_wrapped_near_duplicate_passages(spark):
    paragraph = generate_text(1, 100) + "."
    unique_texts = [fill(generate_text(10 + n, 60)) + "." for n in range(4)]
    near_duplicate = replace_words(paragraph, 33, 66)
    line = generate_text(2, 60)
    halves = [generate_text(3, 70) + ".", generate_text(4, 70) + "."]
    cases = [
        (fill(paragraph, 60), None),
        (f"Title\n\n{fill(near_duplicate, 80)}\n{line}", f"Title\n{line}"),
        (
            f"{unique_texts[0]}\n\n{fill(near_duplicate)}\n\n{unique_texts[1]}",
            f"{unique_texts[0]}\n{unique_texts[1]}",
        ),
        (
            f"{unique_texts[2]}\n{fill(near_duplicate)}\n{unique_texts[3]}",
            f"{unique_texts[2]}\n{unique_texts[3]}",
        ),
        (fill(near_duplicate).replace("\n", "\r\n\r\n"), ""),
        (near_duplicate, ""),
        (fill(replace_words(paragraph, 20, 45, 70, 95)), None),
        ("\n".join(map(fill, halves)), None),
        (
            "\n".join(
                fill(replace_words(half, position))
                for half, position in zip(halves, (45, 22))
            ),
            "",
        ),
    ]
    result = (
        deduplicate_passages(documents(spark, [text for text, _ in cases]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        text if expected is None else expected for text, expected in cases
    ]
    assert [row.removed_paragraphs for row in result] == [
        int(expected is not None) for _, expected in cases
    ]
