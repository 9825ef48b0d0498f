"""Licence notice detection based on the Dice coefficient of word bigrams. Uses DataFrame functions only.

A notice is a small part of its document, so the templates are compared with each sentence, line and paragraph,
each run of licence-like paragraphs, the whole text, and every sliding window of the template's length.
Exact bounds prune most comparisons: a passage must contain a template keyword and enough template bigrams, and
its size must be close enough to the template's. Each row is processed independently.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    instr,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelkin.llm.frames import nested_literal, document_id, let, text_or_empty
from reelkin.llm.license_templates import TEMPLATES
from reelkin.llm.license_windows import (
    HASH_TABLE_TYPE,
    MATCHES_TYPE,
    build_hash_table,
    holds,
    find_window_matches,
)

# After lower-casing, a word is a run of letters, or a number such as 3 or 2.0.
WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
# The British spelling and its normalized form.
SPELLING_VARIANTS = ("licence", "license")
# Sentence, line and paragraph delimiters.
BOUNDARY_PATTERNS = (r"(?<=[.!?])\s+", r"\n", r"\n[^\p{L}\p{N}\n]*\n")
# A paragraph that shares a prefix of this many words with a template starts a new licence.
PREFIX_WORDS = 3

_RUN_DELIMITER = "\0"
_WORD_AND_SEPARATOR_PATTERN = rf"({WORD_PATTERN})[^\p{{L}}0-9]*"
# A template's ``size`` is its distinct bigram count, and its ``width`` is its total bigram count.
_TEMPLATE_TYPE = f"array<struct<license: string, bigrams: {HASH_TABLE_TYPE}, size: int, width: int, least: int, most: int>>"
_SIZE_CLASS_TYPE = (
    f"array<struct<bigrams: {HASH_TABLE_TYPE}, templates: {_TEMPLATE_TYPE}>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = 75,
) -> DataFrame:
    """Detect licence notices and return ``(doc_id, license, dice, passage, licenses)`` for each row.

    A passage matches the most similar of the ``(licence, text)`` `templates` if their Dice coefficient is at least
    `percent`. The same threshold applies between a sliding window and the template of its length. ``licenses`` is
    the sorted list of matched licences; the three columns before it describe the best match. Because licences share
    whole paragraphs, an inexact match counts only if `percent` of its words lie outside better matches. Ties are
    broken by licence name, then by passage in sort order, and finally by window position. A coefficient below 1 can
    indicate a related licence, such as another version, or just a mention of its name, so ``passage`` is returned
    for manual review.

    If nothing matches, as for a null or empty text, ``license`` and ``passage`` are null, ``dice`` is 0 and
    ``licenses`` is empty. Texts are never truncated. Duplicate rows and null ids are preserved.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    template_words = [
        regex.findall(WORD_PATTERN, text.lower().replace(*SPELLING_VARIANTS))
        for _, text in templates
    ]
    bigram_sets = [
        (name, set(pairwise(words)))
        for (name, _), words in zip(templates, template_words)
    ]
    # Count each word once per template, or the long ones would make "work" seem more common than "this".
    doc_freq = Counter(word for words in template_words for word in set(words))
    templates_by_class, bigrams_by_class, keywords = (
        defaultdict(list),
        defaultdict(set),
        set(),
    )
    for (name, bigrams), words in zip(bigram_sets, template_words):
        if not bigrams:
            raise ValueError(f"a template of {name} has fewer than two words")
        min_size, max_size = size_bounds(len(bigrams), percent)
        sizes = {
            "size": len(bigrams),
            "width": len(words) - 1,
            "least": min_size,
            "most": max_size,
        }
        size_class, bigram_strings = len(bigrams).bit_length(), set(
            map(" ".join, bigrams)
        )
        templates_by_class[size_class].append(
            {"license": name, "bigrams": build_hash_table(bigram_strings), **sizes}
        )
        bigrams_by_class[size_class] |= bigram_strings
        keywords |= _select_keywords(bigrams, min_size, doc_freq)
    class_records = [
        {"bigrams": build_hash_table(bigrams_by_class[size_class]), "templates": group}
        for size_class, group in templates_by_class.items()
    ]
    size_classes = nested_literal(class_records, _SIZE_CLASS_TYPE)
    all_templates = flatten(size_classes["templates"])
    all_bigrams = nested_literal(
        build_hash_table(set().union(*bigrams_by_class.values())), HASH_TABLE_TYPE
    )

    def has_keyword(text: Column) -> Column:
        return arrays_overlap(
            _tokenize(text), nested_literal(sorted(keywords), "array<string>")
        )

    def has_min_overlap(bigrams: Column) -> Column:
        """Return whether enough of a passage's bigrams occur in at least one template."""
        overlap = F.size(
            F.filter(bigrams, lambda bigram: holds(all_bigrams, bigram))
        ).cast("long")
        return 200 * overlap >= percent * (overlap + F.size(bigrams))

    def summarize(ranked_matches: Column) -> Column:
        best = get(ranked_matches, 0)
        return struct(
            best["license"].alias("license"),
            coalesce(best["dice"], lit(0.0)).alias("dice"),
            when(
                best.isNotNull(),
                coalesce(best["passage"], _extract_match_text(text, best)),
            ).alias("passage"),
            sort_array(
                array_distinct(_suppress_overlaps(ranked_matches, percent)["license"])
            ).alias("licenses"),
        )

    text = col("text")
    segments = [split(text, pattern) for pattern in BOUNDARY_PATTERNS]
    passages = array_distinct(
        concat(
            array(text),
            *segments,
            _paragraph_runs(text, has_min_overlap, _template_prefixes(template_words)),
        )
    )
    nearest = transform(
        F.filter(passages, has_keyword),
        lambda passage: _nearest_template(passage, all_templates, has_min_overlap),
    )
    passage_matches = F.filter(nearest, lambda match: match["dice"] >= percent / 100)
    located_matches = transform(
        passage_matches, lambda match: _locate_match(text, match)
    )
    # Lower-casing can split a word, so tokenize first to keep word offsets aligned with the original text.
    words = transform(regexp_extract_all(text, lit(WORD_PATTERN), 0), _normalize_text)
    window_matches = let(
        let(words, _all_bigrams),
        lambda bigrams: find_window_matches(
            bigrams, size_classes, all_bigrams, percent
        ),
    )
    matches = when(
        has_keyword(text), _rank_matches(concat(located_matches, window_matches))
    ).otherwise(nested_literal([], MATCHES_TYPE))
    return documents.select(document_id(), text_or_empty()).select(
        "doc_id", inline(array(let(matches, summarize)))
    )


def size_bounds(size: int, percent: int) -> tuple[int, int]:
    """Return the minimum and maximum bigram count at which a passage can reach `percent` with a template of `size`.

    The minimum is also the minimum overlap, since at best the passage is a subset of the template.
    """
    return -(-size * percent // (200 - percent)), size * (200 - percent) // percent


def _select_keywords(
    bigrams: set[tuple[str, str]], min_overlap: int, doc_freq: Counter
) -> set[str]:
    """Select a template's longest, rarest words until a passage with none of them cannot reach `min_overlap`."""
    words = sorted(
        {word for bigram in bigrams for word in bigram},
        key=lambda word: (len(word), -doc_freq[word], word),
    )
    keywords: set[str] = set()
    while sum(keywords.isdisjoint(bigram) for bigram in bigrams) >= min_overlap:
        keywords.add(words.pop())
    return keywords


def _template_prefixes(template_words: list[list[str]]) -> list[str]:
    """Return the n-grams that start a template and never occur later in any template."""
    ngrams = [
        [" ".join(words[start : start + PREFIX_WORDS]) for start in range(len(words))]
        for words in template_words
    ]
    return sorted(
        {phrases[0] for phrases in ngrams}
        - {phrase for phrases in ngrams for phrase in phrases[1:]}
    )


def _normalize_text(text: Column) -> Column:
    return replace(lower(text), *map(lit, SPELLING_VARIANTS))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(_normalize_text(text), lit(WORD_PATTERN), 0)


def _all_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return transform(next_words, lambda word, pos: concat_ws(" ", words[pos], word))


def _distinct_bigrams(words: Column) -> Column:
    return array_distinct(_all_bigrams(words))


def _paragraph_runs(
    text: Column, has_min_overlap: Callable[[Column], Column], prefixes: list[str]
) -> Column:
    """Return maximal runs of paragraphs that pass `has_min_overlap`, split where one starts with any of `prefixes`."""

    def mark_paragraph(paragraph: Column) -> Column:
        def mark_boundary(words: Column) -> Column:
            starts_license = concat_ws(" ", F.slice(words, 1, PREFIX_WORDS)).isin(
                prefixes
            )
            return (
                when(~let(_distinct_bigrams(words), has_min_overlap), _RUN_DELIMITER)
                .when(starts_license, concat(lit(_RUN_DELIMITER), paragraph))
                .otherwise(paragraph)
            )

        return let(_tokenize(paragraph), mark_boundary)

    marked_text = concat_ws(
        "", transform(split(text, f"(?={BOUNDARY_PATTERNS[-1]})"), mark_paragraph)
    )
    return transform(
        split(marked_text, _RUN_DELIMITER), lambda run: btrim(run, lit("\n"))
    )


def _locate_match(text: Column, match: Column) -> Column:
    """Add the ``start`` and ``stop`` word offsets of the passage's first occurrence to its match."""
    start = regexp_count(
        left(text, instr(text, match["passage"]) - 1), lit(WORD_PATTERN)
    )
    stop = start + regexp_count(match["passage"], lit(WORD_PATTERN))
    return match.withField("start", start).withField("stop", stop)


def _extract_match_text(text: Column, match: Column) -> Column:
    """Extract the original text from a match's first word to its last."""
    with_separators, words = (
        regexp_extract_all(text, lit(_WORD_AND_SEPARATOR_PATTERN), group)
        for group in (0, 1)
    )
    leading = F.slice(
        with_separators, match["start"] + 1, match["stop"] - match["start"] - 1
    )
    return concat(array_join(leading, ""), words[match["stop"] - 1])


def _rank_matches(matches: Column) -> Column:
    """Sort the matches from best to worst."""

    def with_sort_key(match: Column) -> Column:
        return struct(
            -match["dice"],
            match["license"],
            match["passage"].isNull(),
            match.alias("match"),
        )

    return sort_array(transform(matches, with_sort_key))["match"]


def _suppress_overlaps(ranked_matches: Column, percent: int) -> Column:
    """Keep exact matches and those with at least `percent` of their words outside higher-ranked accepted matches."""

    def add_match(accepted: Column, match: Column) -> Column:
        start, stop = match["start"], match["stop"]

        def accumulate_gaps(acc: Column, span: Column) -> Column:
            covered_until, n_uncovered = acc[0], acc[1]
            return array(
                greatest(covered_until, span[1]),
                n_uncovered + greatest(span[0] - covered_until, lit(0)),
            )

        overlapping = F.filter(
            accepted, lambda other: (other["start"] < stop) & (other["stop"] > start)
        )
        spans = sort_array(
            transform(overlapping, lambda other: array(other["start"], other["stop"]))
        )
        n_uncovered = aggregate(
            concat(spans, array(array(stop, stop))),
            array(start, lit(0)),
            accumulate_gaps,
        )[1]
        should_accept = (match["dice"] == 1) | (
            n_uncovered.cast("long") * 100 >= (stop - start).cast("long") * percent
        )
        return when(should_accept, concat(accepted, array(match))).otherwise(accepted)

    return aggregate(ranked_matches, nested_literal([], MATCHES_TYPE), add_match)


def _best(matches: Column) -> Column:
    """Return the match with the highest Dice coefficient, or null if there are no matches."""
    return array_min(
        transform(matches, lambda match: struct(-match["dice"], match.alias("match")))
    )["match"]


def _nearest_template(
    passage: Column, templates: Column, has_min_overlap: Callable[[Column], Column]
) -> Column:
    def find_best_match(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            overlap = F.size(
                F.filter(bigrams, lambda bigram: holds(template["bigrams"], bigram))
            )
            dice = 2 * overlap / (F.size(bigrams) + template["size"])
            return struct(
                dice.alias("dice"),
                template["license"].alias("license"),
                passage.alias("passage"),
            )

        candidates = F.filter(
            templates,
            lambda template: F.size(bigrams).between(
                template["least"], template["most"]
            ),
        )
        return when(
            has_min_overlap(bigrams), _best(transform(candidates, score_template))
        )

    return let(let(_tokenize(passage), _distinct_bigrams), find_best_match)
