"""Tests for phrase search and license scanning against brute force, plus query plan checks for JVM-only operators."""

import random
from importlib.resources import files
from itertools import pairwise

import pytest
import regex

from reelkin.llm import licenses
from reelkin.llm.license_templates import BODIES, END_OF_TERMS, TEMPLATES, TEXTS
from reelkin.llm.phrase_index import build_index, find_phrases
from reelkin.llm.text_signals import text_signals
from tests.llm.support import documents, replace_words, generate_text
from tests.support import rows


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_finds_exact_phrases_of_frequent_terms(spark, limits, broadcast_rows):
    limits(broadcast_rows=broadcast_rows, task_rows=100)
    rng = random.Random(0)
    texts = [rng.choices("abc", [6, 3, 1], k=size) for size in range(0, 120, 10)]
    phrases = [
        (phrase_id, rng.choices("abc", [6, 3, 1], k=phrase_id % 6 + 1))
        for phrase_id in range(20)
    ] + [(20, ["a", "z"])]
    index = build_index(documents(spark, [", ".join(text).title() for text in texts]))
    result = find_phrases(
        index, spark.createDataFrame(phrases, "phrase long, terms array<string>")
    )
    assert rows(result.drop("row")) == [
        (phrase_id, doc_id, start, start + len(terms), True)
        for phrase_id, terms in phrases
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if text[start : start + len(terms)] == terms
    ]


def test_proximity_search_matches_within_slop(spark):
    texts = [
        "the red fox ran",
        "the red sly fox ran",
        "the red old sly fox ran",
        "fox ran the",
        "the red ran the fox",
    ]
    phrases = spark.createDataFrame(
        [(1, ["the", "red", "fox", "ran"])], "phrase long, terms array<string>"
    )
    result = find_phrases(build_index(documents(spark, texts)), phrases, slop=1)
    assert rows(result.select("doc_id", "start", "stop", "exact")) == [
        (0, 0, 4, True),
        (1, 0, 5, False),
    ]


def test_pruned_license_scan_matches_brute_force(spark):
    def extract_bigrams(text: str) -> set:
        return set(pairwise(regex.findall(licenses.WORD_PATTERN, text.lower())))

    def find_best_match(text: str) -> tuple[str | None, float]:
        passages = [
            extract_bigrams(part)
            for pattern in ("^", *licenses.BOUNDARY_PATTERNS)
            for part in regex.split(pattern, text)
        ]
        candidates = [(a, name, b) for a in passages for name, b in templates]
        text_bigrams = list(
            pairwise(regex.findall(licenses.WORD_PATTERN, text.lower()))
        )
        for (name, b), width in zip(templates, window_widths):
            candidates += [
                (set(text_bigrams[start : start + width]), name, b)
                for start in range(len(text_bigrams) - width + 1)
            ]
        neg_dice, name = min(
            (-2 * len(a & b) / (len(a) + len(b)), name) for a, name, b in candidates
        )
        return (name, -neg_dice) if -neg_dice >= 0.75 else (None, 0.0)

    rng = random.Random(0)
    templates = [(name, extract_bigrams(text)) for name, text in TEMPLATES]
    texts = [
        replace_words(text, *rng.sample(range(14), 2))
        for _, text in TEMPLATES[::3] + TEXTS
    ]
    texts += [
        f"{generate_text(0, 30)} {text} {text[: len(text) // 2]} {generate_text(1, 30)}"
        for text in texts
        if len(text) < 2_000
    ]
    window_widths = [
        len(regex.findall(licenses.WORD_PATTERN, text)) - 1 for _, text in TEMPLATES
    ]
    expected = [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)]
    assert {row[1] is None for row in expected} == {True, False}
    assert (
        rows(
            licenses.scan_licenses(documents(spark, texts)).select(
                "doc_id", "license", "dice"
            )
        )
        == expected
    )


def test_detects_notices_in_sentences_lines_and_comment_blocks(spark):
    header = "\n".join(f" * {line}" for line in dict(TEXTS)["GPL-2.0"].splitlines())
    texts = [
        f"{generate_text(0, 90)}. ALL RIGHTS RESERVED. {generate_text(1, 90)}\nreleased under the MIT Licence\n{generate_text(2, 40)}",
        f"/* {generate_text(3, 60)}\n *\n{header}\n */\n{generate_text(4, 200)}",
        "Licensed under CC BY-NC-SA 4.0.",
        "The table under the window is reserved, and all pilots need a license.",
    ]
    result = licenses.scan_licenses(documents(spark, texts)).select(
        "doc_id", "licenses"
    )
    expected = [
        ["LicenseRef-All-Rights-Reserved", "MIT"],
        ["GPL-2.0"],
        ["CC-BY-NC-SA-4.0"],
        [],
    ]
    assert rows(result) == list(enumerate(expected))


@pytest.mark.parametrize("margin", ["", " * "])
def test_distinguishes_similar_multi_paragraph_licenses(spark, margin):
    def format_license(name: str) -> str:
        paragraphs = regex.sub(r"\n(?=\d\. |THIS SOFTWARE)", "\n\n", dict(TEXTS)[name])
        return "\n".join(margin + line for line in paragraphs.split("\n"))

    bsd2, bsd3 = "BSD-2-Clause", "BSD-3-Clause"
    texts = [
        format_license(bsd3),
        "\n\n".join(
            [generate_text(0, 400), format_license(bsd3), generate_text(1, 400)]
        ),
        "\n\n".join(
            [generate_text(2, 400), format_license(bsd2), generate_text(3, 400)]
        ),
        "\n\n".join(
            [format_license(bsd3), generate_text(4, 400), format_license(bsd2)]
        ),
    ]
    result = licenses.scan_licenses(documents(spark, texts)).select(
        "doc_id", "licenses", "dice"
    )
    assert rows(result) == [
        (0, [bsd3], 1.0),
        (1, [bsd3], 1.0),
        (2, [bsd2], 1.0),
        (3, [bsd2, bsd3], 1.0),
    ]


def test_adjacent_licenses_are_each_matched_in_full(spark):
    def format_license(name: str) -> str:
        return regex.sub(
            r"\n(?=\d\. |TH\w+ SOFTWARE IS|The above)", "\n\n", dict(TEXTS)[name]
        )

    license_lists = [
        ["BSD-3-Clause", "MIT"],
        ["MIT", "BSD-2-Clause", "ISC"],
        ["BSD-3-Clause", "BSD-2-Clause"],
    ]
    texts = [
        "\n\n".join(
            [generate_text(0, 400), *map(format_license, names), generate_text(1, 400)]
        )
        for names in license_lists
    ]
    result = licenses.scan_licenses(documents(spark, texts)).select(
        "doc_id", "licenses", "dice"
    )
    assert rows(result) == [
        (doc_id, sorted(names), 1.0) for doc_id, names in enumerate(license_lists)
    ]


def test_detects_licenses_regardless_of_line_and_sentence_breaks(spark):
    bsd2, bsd3 = "BSD-2-Clause", "BSD-3-Clause"
    wrapped = dict(TEXTS)[bsd3]
    cases = [
        (wrapped, [bsd3]),
        (regex.sub(r"\n(?!\d\. |THIS SOFTWARE)", " ", wrapped), [bsd3]),
        (wrapped.replace("\n", " "), [bsd3]),
        (dict(TEXTS)[bsd2], [bsd2]),
        (f"{wrapped}\n{dict(TEXTS)[bsd2]}", [bsd2, bsd3]),
        (
            f"{wrapped}\n{generate_text(2, 6)}\n{replace_words(wrapped, 5, 40, 75)}",
            [bsd3],
        ),
        ("This work is licensed under the table by the window", []),
        # The company name is fictional.
        (
            "Copyright 2020 İnci Corp, released under\nthe MIT Licence, and sent to you as a gift",
            ["MIT"],
        ),
    ]
    texts = [
        f"{generate_text(0, 400)}\n{text}\n{generate_text(1, 400)}" for text, _ in cases
    ]
    result = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.licenses, row.dice) for row in result] == [
        (names, float(bool(names))) for _, names in cases
    ]
    assert (result[0].passage, result[-1].passage) == (
        wrapped.rstrip("."),
        "released under\nthe MIT Licence",
    )


def test_identifies_full_license_files_with_and_without_appendix(spark):
    names = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    full_texts = {
        name: (files("reelkin.llm") / "license_texts" / f"{name}.txt").read_text()
        for name in names
    }
    full_texts["AGPL-3.0"] = dict(BODIES)["AGPL-3.0"]
    cases = [(full_texts["LGPL-3.0"] + full_texts["GPL-3.0"], ["GPL-3.0", "LGPL-3.0"])]
    for name, text in full_texts.items():
        terms = text.partition(END_OF_TERMS)[0]
        reflowed = replace_words(" ".join(terms.split()), *range(50, 6_000, 200))
        cases += [
            (variant, [name])
            for variant in (
                text,
                terms,
                f"{generate_text(0, 2_000)} {reflowed} {generate_text(1, 2_000)}",
            )
        ]
    result = (
        licenses.scan_licenses(documents(spark, [text for text, _ in cases]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, row.licenses) for row in result] == [
        (expected[0], expected) for _, expected in cases
    ]
    assert min(row.dice for row in result) > 0.97


@pytest.mark.parametrize("operator", [licenses.scan_licenses, text_signals])
def test_row_wise_operators_prune_columns_and_avoid_shuffles_and_python_udfs(
    spark, data_root, operator
):
    result = operator(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert not any(node in plan for node in ("Exchange", "Python", "InArrow"))
