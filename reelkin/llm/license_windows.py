"""Sliding-window matching of licence templates over a text's words, ignoring line and sentence breaks.

Each step adds one bigram and removes one, so the window's counts are updated incrementally and the cost of a pass
is independent of the template length. Uses DataFrame functions only.
"""

import zlib
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    concat,
    crc32,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from reelkin.llm.frames import nested_literal, let

HASH_TABLE_TYPE = "array<array<string>>"
# ``start`` and ``stop`` are word offsets. A window's ``passage`` is null and is extracted only when needed.
MATCHES_TYPE = "array<struct<dice: double, license: string, passage: string, start: int, stop: int>>"

_WINDOW_STATE_TYPE = (
    f"struct<common: int, size: int, dice: double, peaks: {MATCHES_TYPE}>"
)


def build_hash_table(bigrams: Collection[str]) -> list[list[str]]:
    """Hash the bigrams into buckets for `holds`, because Spark's array and map lookups are linear scans."""
    buckets: list[list[str]] = [[] for _ in range(len(bigrams) // 2 + 1)]
    for bigram in sorted(bigrams):
        buckets[zlib.crc32(bigram.encode()) % len(buckets)].append(bigram)
    return buckets


def holds(table: Column, bigram: Column) -> Column:
    """Return whether a table from `build_hash_table` contains the bigram."""
    return array_contains(
        table[(crc32(bigram.cast("binary")) % F.size(table)).cast("int")], bigram
    )


def find_window_matches(
    bigrams: Column, size_classes: Column, all_bigrams: Column, percent: int
) -> Column:
    """Return the windows of `bigrams` where the Dice coefficient with a template peaks at `percent` or more.

    Each of the `size_classes` holds ``templates`` of similar size and the union of their ``bigrams``. This avoids
    probing the many short templates for common bigrams that occur only in the long ones.
    """

    def filter_positions(table: Column, positions: Column) -> Column:
        return F.filter(positions, lambda pos: holds(table, bigrams[pos]))

    def find_candidates(known_positions: Column) -> Column:
        def search_size_class(size_class: Column) -> Column:
            def build_ranges(positions: Column) -> Column:
                eligible = F.filter(
                    size_class["templates"],
                    lambda template: template["least"] <= F.size(positions),
                )
                return transform(
                    eligible,
                    lambda t: _candidate_range(
                        filter_positions(t["bigrams"], positions), t, F.size(bigrams)
                    ),
                )

            return let(
                filter_positions(size_class["bigrams"], known_positions), build_ranges
            )

        return F.filter(
            flatten(transform(size_classes, search_size_class)),
            lambda span: span.isNotNull(),
        )

    def scan_candidates(candidates: Column) -> Column:
        def find_peaks(occurrences: Column) -> Column:
            return flatten(
                transform(
                    candidates,
                    lambda span: _find_window_peaks(
                        bigrams, occurrences, span, percent
                    ),
                )
            )

        return when(
            F.size(candidates) > 0, let(_adjacent_occurrences(bigrams), find_peaks)
        ).otherwise(nested_literal([], MATCHES_TYPE))

    positions = transform(
        bigrams, lambda bigram, pos: when(holds(all_bigrams, bigram), pos)
    )
    return let(
        let(F.filter(positions, lambda pos: pos.isNotNull()), find_candidates),
        scan_candidates,
    )


def _candidate_range(
    shared_positions: Column, template: Column, n_bigrams: Column
) -> Column:
    """Return the ``first`` to ``last`` range covering all windows with enough shared bigrams, or null if none."""
    width = template["width"]

    def filter_dense_hits(hits: Column) -> Column:
        return F.filter(
            hits,
            lambda hit, index: get(hits, index + template["least"] - 1) - hit < width,
        )

    def to_range(hits: Column) -> Column:
        first = greatest(array_min(hits) - width + 1, lit(0))
        last = least(array_max(hits) + width, n_bigrams) - 1
        return when(
            F.size(hits) > 0,
            struct(
                template.alias("template"), first.alias("first"), last.alias("last")
            ),
        )

    return let(let(shared_positions, filter_dense_hits), to_range)


def _adjacent_occurrences(bigrams: Column) -> Column:
    """Return, for each position, the nearest positions ``before`` and ``after`` it with the same bigram, or null."""

    def link_occurrences(sorted_entries: Column) -> Column:
        def link_entry(entry: Column, index: Column) -> Column:
            def get_occurrence(offset: int) -> Column:
                neighbour = get(sorted_entries, index + offset)
                return when(neighbour["bigram"] == entry["bigram"], neighbour["place"])

            return struct(
                entry["place"].alias("place"),
                get_occurrence(-1).alias("before"),
                get_occurrence(1).alias("after"),
            )

        return sort_array(transform(sorted_entries, link_entry))

    entries = transform(
        bigrams, lambda bigram, pos: struct(bigram.alias("bigram"), pos.alias("place"))
    )
    return let(sort_array(entries), link_occurrences)


def _find_window_peaks(
    bigrams: Column, occurrences: Column, span: Column, percent: int
) -> Column:
    """Return the windows in `span` whose Dice coefficient is a local maximum. Adjacent ties keep the first window."""
    template, first = span["template"], span["first"]

    def slide_window(state: Column, end: Column) -> Column:
        start = end - template["width"] + 1
        peaks = state["peaks"]
        is_added = coalesce(occurrences[end]["before"], lit(-1)) < greatest(
            start, first
        )
        is_removed = when(
            start > first, coalesce(occurrences[start - 1]["after"], end) >= end
        ).otherwise(False)

        def overlap_delta(is_changed: Column, pos: Column) -> Column:
            return when(
                is_changed, holds(template["bigrams"], bigrams[pos]).cast("int")
            ).otherwise(0)

        def update_state(counts: Column) -> Column:
            overlap, size = counts[0], counts[1]
            dice = when(
                start >= first, 2 * overlap / (size + template["size"])
            ).otherwise(0.0)
            peak = array(
                struct(dice, template["license"], lit(None), start, end + 2)
            ).cast(MATCHES_TYPE)
            previous_is_peak = get(peaks, F.size(peaks) - 1)["dice"].eqNullSafe(
                state["dice"]
            )
            with_peak = concat(
                F.slice(peaks, 1, F.size(peaks) - previous_is_peak.cast("int")), peak
            )
            is_new_peak = (dice >= percent / 100) & (dice > state["dice"])
            next_peaks = when(is_new_peak, with_peak).otherwise(peaks)
            return struct(
                overlap.alias("common"),
                size.alias("size"),
                dice.alias("dice"),
                next_peaks.alias("peaks"),
            )

        overlap = (
            state["common"]
            + overlap_delta(is_added, end)
            - overlap_delta(is_removed, start - 1)
        )
        return let(
            array(
                overlap, state["size"] + is_added.cast("int") - is_removed.cast("int")
            ),
            update_state,
        )

    initial_state = nested_literal(
        {"common": 0, "size": 0, "dice": 0.0, "peaks": []}, _WINDOW_STATE_TYPE
    )
    return aggregate(sequence(first, span["last"]), initial_state, slide_window)[
        "peaks"
    ]
