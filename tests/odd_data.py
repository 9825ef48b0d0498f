"""Generate a small, fully synthetic test dataset made up mostly of edge cases."""

import math
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np

from tests.brute_force import bucket
from tests.support import INT64_MAX, INT64_MIN, at, npz, write_folder

HIT_FILM, INTRO_CLIP, SHARED_ACCOUNT = 7, 999, 77
COLLIDING_ITEMS = (267, 317)
USERS = [*range(1, 36), -5, 2**53 + 1, INT64_MIN, INT64_MAX]
ITEMS = [*range(1, 45), *COLLIDING_ITEMS, -1, 2**53 + 1, INT64_MIN, INT64_MAX]

BAD_LINES = [
    *["", " \t ", "7", "1 2 3", "1,2", "1\N{NO-BREAK SPACE}2", "3\t4" * 5000],
    *[
        "a b",
        "1.0 2",
        "1_0 2",
        "1 2e3",
        '"1" "2"',
        "+ 1",
        "--1 2",
        "1 0x2f",
        "1 \N{ARABIC-INDIC DIGIT TWO}",
    ],
    *[
        f"{INT64_MAX + 1} 1",
        f"1 {INT64_MIN - 1}",
        "1 2\N{LINE SEPARATOR}",
        "1 2\x85",
        "\x001 2",
    ],
]
LINE_FORMATS = [
    "{}\t{}",
    "{}\t{}",
    "  {}   {} ",
    "\v{}\f{}\t",
    "{:+d} {:+d}",
    "{:030d}\t{:025d}",
]


def _generate_plays(rng: random.Random) -> list[tuple[int, int]]:
    plays = [
        (user, item)
        for user in USERS
        for item in rng.choices(ITEMS, k=rng.randint(1, 14))
    ]
    plays += [(SHARED_ACCOUNT, item) for item in rng.choices(ITEMS, k=200)]
    plays += [(78, item) for user, item in plays if user == SHARED_ACCOUNT and item % 5]
    plays += [(user, HIT_FILM) for user in range(100, 125) for _ in range(1 + user % 3)]
    plays += [
        (200, 5000),
        (201, COLLIDING_ITEMS[0]),
        (202, COLLIDING_ITEMS[1]),
        (203, 5001),
        (204, 5001),
    ]
    return plays + [
        (user, INTRO_CLIP) for user in sorted({user for user, _ in plays} | {300})
    ]


def _make_vector(values: dict[int, float], dense: bool) -> dict:
    if dense:
        return {
            "type": 1,
            "values": [float(values.get(index, 0)) for index in range(10_000)],
        }
    return {
        "type": 0,
        "size": 10_000,
        "indices": sorted(values),
        "values": [values[i] for i in sorted(values)],
    }


def _make_saved_features(plays: list[tuple[int, int]]) -> list[tuple]:
    histories = {
        user: [item for play_user, item in plays if play_user == user]
        for user, _ in plays
    } | {301: []}
    doc_freq = Counter(
        index for items in histories.values() for index in set(map(bucket, items))
    )
    features = []
    for user, items in histories.items():
        term_freq = Counter(map(bucket, items))
        tfidf = {
            index: n * math.log(len(histories) / (doc_freq[index] + 1))
            for index, n in term_freq.items()
        }
        features.append(
            (
                user,
                items,
                _make_vector(term_freq, user % 11 == 3),
                _make_vector(tfidf, user % 13 == 1),
            )
        )
    return [row for row in features if row[0] != 9]


def _make_archives(plays: list[tuple[int, int]]) -> list[tuple[str, bytes]]:
    pairs = np.array(plays)
    small_id_pairs = pairs[(pairs >= 0).all(axis=1) & (pairs < 2**15).all(axis=1)]
    mixed_archive = npz(
        True,
        swapped=pairs[100:300].astype(">i8"),
        by_column=np.asfortranarray(pairs[300:]),
        narrow=small_id_pairs[:40].astype("u2"),
        nothing=pairs[:0],
        too_large=np.array([[1, 2**63]], "u8"),
        floats=small_id_pairs[:3].astype(float),
        objects=small_id_pairs[:3].astype(object),
        scalar=np.array(3),
        three=np.ones((2, 3), int),
    )
    valid_archive = npz(arr_0=pairs[:100])
    names = [
        "a.npz",
        "_copy of a+b%20:é.npz",
        "mixed.npz",
        "cut.npz",
        "empty.npz",
        ".text.npz",
    ]
    return list(
        zip(
            names,
            [
                valid_archive,
                valid_archive,
                mixed_archive,
                mixed_archive[:-30],
                b"",
                b"not a zip",
            ],
        )
    )


def write_edge_case_folder(data_dir: Path) -> str:
    rng = random.Random(7)
    boundary_times = [
        at(3, 15),
        at(3, 15) - timedelta(microseconds=1),
        at(2, 15),
        at(3, 9, 10),
        at(1, 1),
    ]

    def sample_timestamp():
        return (
            rng.choice(boundary_times)
            if rng.random() < 0.2
            else at(2, 1) + timedelta(days=rng.uniform(0, 58))
        )

    watches = [
        (*play, None if rng.random() < 0.05 else sample_timestamp(), sample_timestamp())
        for play in _generate_plays(rng)
    ]
    watches += [
        *watches[::20],
        (None, 1, sample_timestamp(), sample_timestamp()),
        (400, None, sample_timestamp(), sample_timestamp()),
    ]
    requesting_users = [
        *USERS[::3],
        INT64_MAX,
        SHARED_ACCOUNT,
        100,
        124,
        200,
        201,
        203,
        300,
        301,
        400,
        12345,
        None,
    ]
    requests = [
        (user, sample_timestamp() + timedelta(hours=rng.choice([0, 168])))
        for user in requesting_users * 3
    ]
    requests = [(index - 3, *request) for index, request in enumerate(requests)]

    lines = [rng.choice(LINE_FORMATS).format(*play) for play in _generate_plays(rng)]
    files = {
        "dirty.csv": ["\N{BYTE ORDER MARK}1 2", *lines[:200], *BAD_LINES, "0\t1"],
        "header.csv": ["0\t1", *lines[200:]],
        "Header.csv": [""],
    }
    saved_plays = _generate_plays(rng)
    purchases = _generate_plays(rng)
    visitors = [
        (1, None),
        (2, []),
        (3, [None]),
        (4, [INTRO_CLIP]),
        (5, [8888]),
        (6, [HIT_FILM, None, HIT_FILM, 8888]),
    ]
    visitors += [(visitor, rng.choices(ITEMS, k=visitor)) for visitor in range(7, 14)]
    return write_folder(
        data_dir,
        watches=watches,
        watch_lines=[
            (name, line_no, line)
            for name, file_lines in files.items()
            for line_no, line in enumerate(file_lines, 1)
        ],
        watch_archives=_make_archives(_generate_plays(rng)),
        saved_watched=[
            (*play, 1.0)
            for play in saved_plays[3:] + saved_plays[20:25]
            if play[0] not in (8, 204)
        ],
        saved_features=_make_saved_features(saved_plays),
        rec_requests=requests + requests[::7],
        visitor_histories=visitors + visitors[5:8],
        orders=[(order_key, user) for order_key, (user, _) in enumerate(purchases)]
        + [(-1, None)],
        lineitem=[(order_key, item) for order_key, (_, item) in enumerate(purchases)]
        + [(-1, 1), (-2, 1), (0, None)],
    )
