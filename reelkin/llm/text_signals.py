"""Text quality signals, computed per row over the full text. Uses DataFrame functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from reelkin.llm.frames import document_id, let, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Matches runs of ASCII digits and punctuation, excluding the few marks common to all prose.
NON_LETTER_RUN_PATTERN = r"[!#-&(-+/-@\[-`{-~]+"
ALL_CAPS_PATTERN = r"[A-Z][A-Z]+"
# Characters that count as ending a sentence when they end a line.
TERMINAL_PUNCTUATION = ".!?:;\"')”»。！？"

_POSITION_BITS = 32


def text_signals(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and signal counts. A null text is treated as empty, so all its counts are 0.

    * ``n_words`` counts words split on ASCII whitespace, and ``word_chars`` their code points.
    * ``n_lines`` counts non-blank lines. Of these, ``n_dup_lines`` duplicate an earlier line and ``n_open_lines``
      lack terminal punctuation.
    * ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    * ``n_signs`` counts characters matched by `NON_LETTER_RUN_PATTERN`, and ``n_symbols`` those in `SYMBOLS`.
    * ``n_sign_runs`` counts matches of that pattern with two or more consecutive non-digits.
    * ``n_shouts`` counts runs of two or more uppercase letters.
    """
    text = col("text")

    def compute_signals(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        non_letters = concat_ws("", tokenized["signs"])
        signals = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_open_lines": size(F.filter(lines, _lacks_terminal_punctuation)),
            "n_repeat_words": _duplicate_ngram_words(words),
            "n_signs": octet_length(non_letters),
            "n_symbols": octet_length(
                regexp_replace(non_letters, f"[^{SYMBOLS}]+", "")
            ),
            "n_sign_runs": size(
                F.filter(tokenized["signs"], lambda run: run.rlike("[^0-9]{2}"))
            ),
            "n_shouts": regexp_count(text, lit(ALL_CAPS_PATTERN)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    tokenized = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_extract_all(text, lit(NON_LETTER_RUN_PATTERN), 0).alias("signs"),
    )
    return documents.select(document_id(), text_or_empty()).select(
        "doc_id", inline(array(let(tokenized, compute_signals)))
    )


def _lacks_terminal_punctuation(line: Column) -> Column:
    return ~right(rtrim(line, lit(" \t\r")), lit(1)).isin(list(TERMINAL_PUNCTUATION))


def _duplicate_ngram_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams. Sorting makes duplicates adjacent regardless of text length.

    Integers sort much faster than strings, so trigrams are first sorted as a short hash and a position packed into
    one long. Only those that share a hash are then sorted by their words.
    """

    def pack_trigram(third_word: Column, position: Column) -> Column:
        return (
            shiftleft(
                xxhash64(words[position], words[position + 1], third_word),
                _POSITION_BITS,
            )
            + position
        )

    def unpack_trigram(packed: Column) -> Column:
        position = pmod(packed, lit(1 << _POSITION_BITS)).cast("int")
        return struct(
            concat_ws(" ", *(words[position + n] for n in range(3))).alias("words"),
            position.alias("place"),
        )

    packed_trigrams = transform(F.slice(words, 3, size(words)), pack_trigram)
    candidates = _filter_to_duplicates(
        packed_trigrams, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    positions = _filter_to_duplicates(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )["place"]
    return size(
        array_distinct(
            flatten(
                transform(positions, lambda start: array(start, start + 1, start + 2))
            )
        )
    )


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose `key` occurs more than once. The key must be a prefix of their sort order."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, i: Column) -> Column:
            return (key(get(sorted_values, i - 1)) == key(value)) | (
                key(get(sorted_values, i + 1)) == key(value)
            )

        return F.filter(sorted_values, matches_neighbor)

    return let(sort_array(values), keep_adjacent_duplicates)
