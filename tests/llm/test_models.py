"""Tests for the tokenizer and the learned models against reference implementations."""

import math
import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reelkin.llm import classifier, languages, rules
from reelkin.llm.byte_bpe import Tokenizer, decode, encode
from reelkin.llm.lattice import (
    SCALAR_FALLBACK_WORDS,
    Lattice,
    Vocabulary,
    build_piece_trie,
)
from reelkin.llm.likelihood import PRIOR_PIECES, score_documents
from tests.llm.support import documents, generate_text, words
from tests.support import rows

BYTES = [bytes([byte]) for byte in range(256)]
VOCABULARY = Vocabulary.from_weights(
    {b" ": 9, b"a": 8, b"b": 7, b" a": 6, b"ab": 5, b"bab": 4, "é".encode(): 1}
)


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    matches = [
        (piece_id, text[len(piece) :])
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if text.startswith(piece)
    ]
    return (
        [
            [piece_id, *path]
            for piece_id, rest in matches
            for path in enumerate_segmentations(rest)
        ]
        if text
        else [[]]
    )


def marginal_probability(word: str, probabilities: np.ndarray) -> float:
    return sum(
        probabilities[path].prod()
        for path in enumerate_segmentations(f" {word}".encode())
    )


def test_random_texts_match_reference_encoder_and_round_trip(
    spark, tokenizer, expected_ids
):
    rng = random.Random(0)
    fragments = [
        *"aeinst  \n\t'1é世ж\xa0\x1c\x85\x00!",
        "'ll",
        "the",
        "aaaa",
        "\U0001f600",
        "\N{COMBINING ACUTE ACCENT}",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(300)] + [
        "ab" * 5_000,
        " " * 999,
    ]
    encoded = encode(documents(spark, texts), tokenizer)
    assert rows(encoded.select("doc_id", "ids")) == list(
        enumerate(map(expected_ids, texts))
    )
    assert rows(decode(encoded, tokenizer)) == list(enumerate(map(str.encode, texts)))


def test_pre_tokenization_matches_reference_encoder_for_every_code_point(
    spark, tokenizer, expected_ids
):
    # A symbol absorbs the following apostrophe and splits the contraction; a letter or digit does not.
    probes = [
        f"{chr(code_point)}'s"
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(probes[start : start + 4_096]) for start in range(0, len(probes), 4_096)
    ]
    result = encode(documents(spark, texts), tokenizer).toArrow().sort_by("doc_id")
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, result["ids"])
        if ids.as_py() != expected_ids(text)
    ] == []
    assert result["lossless"].to_pylist() == [True] * len(texts)


def test_token_unreachable_by_merges_only_matches_whole_pre_token(spark):
    result = encode(
        documents(spark, ["abc", "abcd"]), Tokenizer.from_tokens([*BYTES, b"abc"])
    )
    assert rows(result.select("doc_id", "ids")) == [(0, [256]), (1, [97, 98, 99, 100])]
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer.from_tokens(BYTES[1:])


def test_decode_handles_nulls_and_partial_utf8_sequences(spark):
    encoded = spark.createDataFrame(
        [(0, None), (1, [97, None]), (2, [195]), (3, [])],
        "doc_id long, ids array<long>",
    )
    assert rows(decode(encoded, Tokenizer.from_tokens(BYTES))) == [
        (0, None),
        (1, None),
        (2, b"\xc3"),
        (3, b""),
    ]


def test_lattice_marginalizes_over_all_segmentations():
    input_words = ["a", "ababab", "bébab", "z", "babab"]
    counts = np.array([1, 2, 3, 4, 5])
    lattice = Lattice(
        build_piece_trie(VOCABULARY.pieces), np.log(VOCABULARY.probabilities)
    )
    encoded = np.array([word.encode() for word in input_words], object)
    marginals = [
        marginal_probability(word, VOCABULARY.probabilities) for word in input_words
    ]
    np.testing.assert_allclose(lattice.log_marginals(encoded), np.log(marginals))

    expected_counts = np.zeros(len(VOCABULARY.pieces))
    for word, count, marginal in zip(encoded, counts, marginals):
        for path in enumerate_segmentations(b" " + word):
            np.add.at(
                expected_counts,
                path,
                count * VOCABULARY.probabilities[path].prod() / marginal,
            )
    np.testing.assert_allclose(
        lattice.expected_counts(encoded, counts), expected_counts
    )


def test_scalar_fallback_matches_batched_result_for_long_word():
    lattice = Lattice(
        build_piece_trie(VOCABULARY.pieces), np.log(VOCABULARY.probabilities)
    )
    batch = np.array(
        [generate_text(0, 400, "abé").replace(" ", "").encode()]
        * SCALAR_FALLBACK_WORDS,
        object,
    )
    np.testing.assert_allclose(
        lattice.log_marginals(batch), lattice.log_marginals(batch[:1])[0]
    )
    scalar_counts = lattice.expected_counts(
        batch[:1], np.array([SCALAR_FALLBACK_WORDS])
    )
    np.testing.assert_allclose(
        lattice.expected_counts(batch, np.ones(SCALAR_FALLBACK_WORDS)), scalar_counts
    )


@pytest.mark.parametrize("common_words", [0, 2])
def test_scores_match_for_broadcast_and_joined_words(spark, common_words):
    texts = ["ab AB bab a", "abab é ab", "", "zz ab ba"]
    held_out = col("doc_id") == 3
    scored = score_documents(
        documents(spark, texts),
        VOCABULARY,
        held_out,
        passes=0,
        common_words=common_words,
    )
    end_prob = (3 + 1) / (PRIOR_PIECES + 7 + 3 + 1)
    probabilities = VOCABULARY.probabilities * (1 - end_prob)
    expected = [
        math.log10(
            end_prob
            * math.prod(
                marginal_probability(word, probabilities) for word in words(text)
            )
        )
        for text in texts
    ]
    assert [
        score for _, score in rows(scored.select("doc_id", "score"))
    ] == pytest.approx(expected)


def test_re_estimation_improves_held_out_likelihood(spark):
    docs = documents(spark, [generate_text(seed, 2_000, "ab") for seed in range(2)])
    before, after = (
        score_documents(docs, VOCABULARY, col("doc_id") == 1, passes=n) for n in (0, 1)
    )
    assert (
        after.filter("held_out").first().score > before.filter("held_out").first().score
    )


def test_profile_is_sum_of_nearly_orthogonal_trigram_vectors():
    trigrams, counts = languages._trigram_counts(
        [generate_text(0, 900, "abcdefghijklmno")], languages._letter_table()
    )
    vectors = 1 - 2 * languages._trigram_bits(trigrams).astype(float)
    assert len(trigrams) > 2 * languages.TRIGRAMS_AT_ONCE
    assert np.abs(np.triu(vectors @ vectors.T, 1)).max() < 0.15 * languages.DIMENSIONS
    bundle = languages._bundle(np.zeros(len(trigrams), int), trigrams, counts, 1)
    np.testing.assert_array_equal(bundle[0], np.sqrt(counts).round() @ vectors)


def test_profiles_are_exact_for_large_counts():
    trigrams, _ = languages._trigram_counts(
        [generate_text(0, 200)], languages._letter_table()
    )
    sqrt_counts = 1_000_001 + np.arange(len(trigrams))
    bundle = languages._bundle(
        np.zeros(len(trigrams), int), trigrams, sqrt_counts**2, 1
    )
    np.testing.assert_array_equal(
        bundle[0], sqrt_counts @ (1 - 2 * languages._trigram_bits(trigrams).astype(int))
    )


def test_prototypes_are_independent_of_task_count(spark, monkeypatch):
    train_df = spark.createDataFrame(
        [("a", generate_text(0, 500)), ("b", generate_text(1, 500, "абвгдеж"))],
        "lang string, text string",
    )
    single_task_profiles = languages.learn_profiles(train_df)
    monkeypatch.setattr(languages, "COUNTS_PER_TASK", 200)
    np.testing.assert_array_equal(
        languages.learn_profiles(train_df).prototypes, single_task_profiles.prototypes
    )


def test_rejects_unknown_scripts_and_breaks_ties_alphabetically(spark):
    train_rows = [
        ("b", generate_text(0, 500)),
        ("a", generate_text(0, 500)),
        ("c", generate_text(1, 500, "абвгдеж")),
    ]
    train_rows.append((None, generate_text(2, 500, "αβγδεζ")))
    profiles = languages.learn_profiles(
        spark.createDataFrame(train_rows, "lang string, text string")
    )
    docs = documents(
        spark,
        [
            generate_text(3, 3),
            generate_text(4, 80, "абвгдеж").upper(),
            generate_text(5, 80, "αβγδεζ"),
            "1 + 1",
        ],
    )
    result = rows(
        languages.identify_languages(docs, profiles).select(
            "doc_id", "lang_pred", languages.is_rejected()
        )
    )
    assert (result[0], result[1], result[2][2], result[3]) == (
        (0, "a", False),
        (1, "c", False),
        True,
        (3, "und", True),
    )


def test_hashed_features_are_independent_of_batching():
    texts = ["go go GO", "", "go! Stop 12"]
    doc_indices, features, values = classifier.hashed_features(pa.array(texts))
    for index, text in enumerate(texts):
        _, single_features, single_values = classifier.hashed_features(pa.array([text]))
        np.testing.assert_array_equal(features[doc_indices == index], single_features)
        np.testing.assert_allclose(values[doc_indices == index], single_values)
        assert single_values @ single_values == pytest.approx(bool(text) * 1.0)


def test_shard_averaging_learns_word_order_and_l1_penalty_gives_sparse_weights(
    spark, monkeypatch
):
    monkeypatch.setattr(classifier, "SHARD_EXAMPLES", 50)
    docs = documents(
        spark,
        [
            f"{generate_text(n, 4)} {'very good' if n % 2 else 'good very'}"
            for n in range(240)
        ],
    )
    labels = spark.range(200).selectExpr("id as doc_id", "id % 2 as label")
    # Over ten epochs, an n-gram that occurs in only one example accumulates a gradient of at most about 1.
    dense, sparse = (
        classifier.train_classifier(docs, labels, classifier.TrainingConfig(l1=l1))
        for l1 in (0.0, 1.2)
    )
    scores = rows(classifier.classify(docs.filter("doc_id >= 200"), sparse))
    assert all((score > 0.5) == doc_id % 2 for doc_id, score in scores)
    assert np.count_nonzero(sparse) < np.count_nonzero(dense) / 5


def test_label_model_recovers_rule_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.99, 0.95, 0.9, 0.6]
    accuracy_on_bad = [0.6, 0.8, 0.9, 0.5]
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 4)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, rules.FOR, rules.AGAINST) * (
        rng.random((50_000, 4)) < 0.8
    )
    model = rules.fit_label_model(Counter(map(tuple, votes.tolist())), 4)
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )
    evidence = model.evidence()
    assert (
        model.prior_odds() + evidence[3][rules.AGAINST]
        > 0
        > model.prior_odds() + evidence[0][rules.AGAINST]
    )
