"""Language identification using hyperdimensional computing.

Every letter has a fixed random bipolar vector. A trigram's vector binds its three letter vectors by rotating
each according to its position and multiplying them. A text or language profile bundles (sums) its trigram
vectors, and a text is assigned the language whose profile has the highest cosine similarity to its own.
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from reelkin.llm.batches import (
    GOLDEN_GAMMA,
    as_strings,
    changes,
    iter_chunks,
    mix,
    segment_ids,
)
from reelkin.llm.frames import document_id, text_or_empty
from reelkin.sources.scratch import discard, materialize, row_count

UNDETERMINED = "und"
# The cosine similarity of unrelated profiles has mean 0 and standard deviation 1 / sqrt(2048) = 0.022.
DIMENSIONS = 2048
MAX_LANGUAGES = 1_000
# Target number of trigram count rows per task. Each task bundles them into one vector per language.
COUNTS_PER_TASK = 250_000
# Block sizes for multiplying the text-by-trigram weight matrix by the trigram vectors.
TEXTS_AT_ONCE = 128
TRIGRAMS_AT_ONCE = 1024

_SPACE = ord(" ")
_LETTER_BITS = 21


class LanguageProfiles(NamedTuple):
    """Sorted language names and their prototype vectors, one L2-normalized row per language."""

    languages: list[str]
    prototypes: np.ndarray


def learn_profiles(documents: DataFrame) -> LanguageProfiles:
    """Build a prototype vector for each ``lang`` from the trigrams of all its texts.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Empty input yields
    no profiles. More than `MAX_LANGUAGES` distinct languages is treated as invalid input and raises ValueError.
    """
    labelled = documents.select(col("lang").cast("string"), text_or_empty()).filter(
        col("lang").isNotNull()
    )
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, trigram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row["lang"] for row in counts.select("lang").distinct().head(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    repartitioned = counts.repartition(
        max(math.ceil(row_count(counts) / COUNTS_PER_TASK), 1), "trigram"
    )
    partial_bundles = repartitioned.mapInArrow(
        _bundle_counts, "lang string, part array<double>"
    )
    exploded = partial_bundles.select(
        "lang", posexplode("part").alias("dimension", "value")
    )
    sums = (
        exploded.groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    language_indices = pc.index_in(
        sums["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    bundles = np.zeros((len(languages), DIMENSIONS))
    bundles[language_indices, sums["dimension"].to_numpy()] = sums["value"].to_numpy()
    discard(counts)
    return LanguageProfiles(languages, _normalize_rows(bundles))


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language from its full text alone, returning ``(doc_id, lang_pred, score, n_trigrams)``.

    ``score`` is the cosine similarity to the nearest prototype, clipped at 0, and ``n_trigrams`` counts the
    text's distinct trigrams. Ties go to the first language in sort order. Texts that are null or have no letters
    get ``und`` and a score of 0, as do all texts if there are no profiles. Duplicate rows and null ids are preserved.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(tuple(profiles))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_table, (languages, prototypes) = (
            _letter_table(),
            broadcast_profiles.value,
        )
        labels = pa.array([*languages, UNDETERMINED])
        for chunk in iter_chunks(batches, max_rows=TEXTS_AT_ONCE):
            trigrams, counts = zip(
                *(
                    _trigram_counts([text], letter_table)
                    for text in as_strings(chunk["text"])
                )
            )
            n_trigrams = np.array([len(doc_trigrams) for doc_trigrams in trigrams])
            bundles = _bundle(
                segment_ids(n_trigrams),
                np.concatenate(trigrams),
                np.concatenate(counts),
                len(chunk),
            )
            # The last column is a sentinel for `und`. It is the argmax only when there are no languages.
            cosines = np.column_stack(
                [_normalize_rows(bundles) @ prototypes.T, np.full(len(chunk), -2.0)]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": labels.take(
                        np.where(
                            n_trigrams > 0,
                            cosines.round(12).argmax(axis=1),
                            len(languages),
                        )
                    ),
                    "score": cosines.max(axis=1).clip(0, 1),
                    "n_trigrams": n_trigrams,
                }
            )

    texts = documents.select(document_id(), text_or_empty())
    return texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double, n_trigrams long"
    )


def is_rejected(min_score: float = 0.1, min_trigrams: int = 100) -> Column:
    """Return whether a result of `identify_languages` has no letters or matches none of the trained languages.

    The default `min_score` is 4.5 standard deviations above the similarity of unrelated profiles. Short texts score
    low even against their own language, so those with fewer than `min_trigrams` distinct trigrams are exempt from
    the threshold. If no languages were trained, only texts with no letters are rejected.
    """
    threshold_applies = (col("n_trigrams") >= min_trigrams) & (
        col("lang_pred") != UNDETERMINED
    )
    return (col("n_trigrams") == 0) | (threshold_applies & (col("score") < min_score))


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, np.uint32(_SPACE)
    )


def _trigram_counts(
    texts: list[str], letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct trigrams and their counts, after lowercasing and collapsing non-letter runs to one space."""
    trigrams = []
    for text in texts:
        code_points = letter_table.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        )
        code_points = code_points[
            (code_points != _SPACE) | changes(code_points)
        ].astype(np.int64)
        trigrams.append(
            (code_points[:-2] << _LETTER_BITS | code_points[1:-1]) << _LETTER_BITS
            | code_points[2:]
        )
    return np.unique(np.concatenate(trigrams), return_counts=True)


def _trigram_bits(trigrams: np.ndarray) -> np.ndarray:
    """Return the trigram vectors as bits, with 0 for +1 and 1 for -1, so that binding is an XOR."""
    lanes = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    packed = np.zeros((len(trigrams), len(lanes)), "<u8")
    for position in range(3):
        letter = (trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1).astype(
            np.uint64
        )
        packed ^= np.roll(
            mix((letter[:, None] * np.uint64(len(lanes)) + lanes) * GOLDEN_GAMMA),
            position,
            axis=1,
        )
    return np.unpackbits(packed.view(np.uint8), axis=1)


def _bundle(
    group_ids: np.ndarray, trigrams: np.ndarray, counts: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum each group's distinct trigram vectors, weighted by the rounded square root of their counts.

    The square root stops frequent words from dominating, and integer weights make the sums exact.
    """
    order = np.argsort(trigrams)
    group_ids = group_ids[order]
    trigrams = trigrams[order]
    weights = np.sqrt(counts[order]).round()
    is_first = changes(trigrams)
    column_indices = (np.cumsum(is_first) - 1) % TRIGRAMS_AT_ONCE
    bounds = [*np.flatnonzero(is_first)[::TRIGRAMS_AT_ONCE], len(trigrams)]
    negative_sums = np.zeros((n_groups, DIMENSIONS))
    # float32 is faster and represents integers up to 2 ** 24 exactly.
    dtype = (
        np.float32 if weights.max(initial=0) * TRIGRAMS_AT_ONCE <= 2**24 else np.float64
    )
    for block in map(slice, bounds, bounds[1:]):
        bits = _trigram_bits(trigrams[block][is_first[block]])
        weight_matrix = np.zeros((n_groups, len(bits)), dtype)
        weight_matrix[group_ids[block], column_indices[block]] = weights[block]
        negative_sums += weight_matrix @ bits.astype(dtype)
    return np.bincount(group_ids, weights, n_groups)[:, None] - 2 * negative_sums


def _normalize_rows(bundles: np.ndarray) -> np.ndarray:
    return bundles / np.maximum(np.linalg.norm(bundles, axis=1, keepdims=True), 1)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _letter_table()
    for chunk in iter_chunks(batches, 2 << 20):
        for language in chunk["lang"].unique():
            texts = as_strings(chunk["text"].filter(pc.equal(chunk["lang"], language)))
            trigrams, counts = _trigram_counts(texts, letter_table)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "trigram": trigrams,
                    "n": counts,
                }
            )


def _bundle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_bundles: dict[str, np.ndarray] = {}
    for batch in batches:
        encoded = batch["lang"].dictionary_encode()
        langs = encoded.dictionary.to_pylist()
        bundles = _bundle(
            encoded.indices.to_numpy(),
            batch["trigram"].to_numpy(),
            batch["n"].to_numpy(),
            len(langs),
        )
        partial_bundles |= {
            lang: partial_bundles.get(lang, 0) + bundle
            for lang, bundle in zip(langs, bundles)
        }
    if partial_bundles:
        yield pa.record_batch(
            {"lang": list(partial_bundles), "part": list(partial_bundles.values())}
        )
