"""Tests for text log and archive ingestion. The malformed lines and corrupt files are synthetic test data."""

import io
import zipfile
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from reelkin.errors import BadInputError
from reelkin.plans import ingest, serving
from reelkin.plans import shared_sql as sql
from reelkin.sources import archives
from reelkin.sources.versions import get_current_version, read_table
from reelkin.streaming import counts
from tests import brute_force
from tests.support import assert_tables_equal, npz, query, rows


@pytest.fixture(params=["generated", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def read_output_lines(spark, location: Path) -> list[str]:
    log_dir = Path(get_current_version(spark, str(location)).path("log"))
    return sorted(
        line
        for file in log_dir.glob("part-*")
        for line in file.read_text().splitlines()
    )


def test_convert_preserves_file_names_and_rejects_hidden_archives(spark, tmp_path):
    (tmp_path / "dumps").mkdir()
    for user_id, name in enumerate(["a b.npz", "a%20b.npz", "_x.npz"]):
        (tmp_path / "dumps" / name).write_bytes(npz(pairs=np.array([[user_id, 1]])))
    plays = ingest.convert(spark, f"{tmp_path}/dumps", f"{tmp_path}/log")
    assert rows(plays.select("file_name", "user_id")) == [
        ("a b.npz", 0),
        ("a%20b.npz", 1),
    ]
    assert rows(read_table(spark, f"{tmp_path}/log", "rejects")) == [
        ("_x.npz", "", "hidden")
    ]
    with pytest.raises(BadInputError, match=r"_x.npz\[\] is hidden"):
        ingest.convert(
            spark, f"{tmp_path}/dumps/_x.npz", f"{tmp_path}/log", strict=True
        )


def test_inspect_archives(spark, data_dir):
    expected = [
        (
            file,
            array,
            status,
            *((len(pairs), len(dict(pairs))) if status == "ok" else (None, None)),
        )
        for file, array, status, pairs in brute_force.load_archive_arrays(data_dir)
    ]
    assert rows(ingest.inspect_archives(spark, data_dir)) == sorted(expected)


def test_convert_archives(spark, data_dir, tmp_path):
    arrays = brute_force.load_archive_arrays(data_dir)
    plays = [
        (file, array, n, *pair)
        for file, array, _, pairs in arrays
        for n, pair in enumerate(pairs, 1)
    ]
    assert rows(ingest.convert_archives(spark, data_dir, str(tmp_path))) == sorted(
        plays
    )
    assert read_output_lines(spark, tmp_path) == sorted(
        f"{user}\t{item}" for *_, user, item in plays
    )
    assert rows(read_table(spark, str(tmp_path), "rejects")) == sorted(
        a[:3] for a in arrays if a[2] != "ok"
    )


def test_combine_watch_sources(spark, data_dir, tmp_path):
    feed_plays, log_plays = (
        query(data_dir, f"SELECT user_id, item_id FROM {relation}")
        for relation in (sql.FEED, sql.LOG_PLAYS)
    )
    source_counts = [
        Counter(rows(plays))
        for plays in (feed_plays, log_plays, brute_force.load_archive_plays(data_dir))
    ]
    expected = [
        (*pair, *(counter[pair] for counter in source_counts), n)
        for pair, n in sum(source_counts, Counter()).items()
    ]
    assert rows(ingest.combine_watch_sources(spark, data_dir, str(tmp_path))) == sorted(
        expected
    )

    expected_reject_counts = {
        "feed_rejects": len(query(data_dir, "FROM watches")) - len(feed_plays),
        "line_rejects": len(query(data_dir, "FROM watch_lines")) - len(log_plays),
        "archive_rejects": sum(
            array[2] != "ok" for array in brute_force.load_archive_arrays(data_dir)
        ),
    }
    assert {
        name: read_table(spark, str(tmp_path), name).count()
        for name in expected_reject_counts
    } == expected_reject_counts


def test_archives_to_recommendations(spark, data_dir):
    ranked_sql = sql.ranked(
        sql.scores(
            sql.neighbors(sql.weights("(FROM dumped)"), sql.REQUESTING_USERS), "dumped"
        )
    )
    expected = query(
        data_dir, f"FROM {ranked_sql}", dumped=brute_force.load_archive_plays(data_dir)
    )
    assert len(expected) > 0
    assert_tables_equal(serving.archives_to_recommendations(spark, data_dir), expected)


def test_strict_conversion_reports_invalid_input_and_preserves_existing_log(
    spark, tmp_path
):
    archive_dir = tmp_path / "my dumps"
    log_dir = tmp_path / "log"
    archive_dir.mkdir()
    (archive_dir / "good.npz").write_bytes(npz(pairs=np.array([[1, 2]])))
    ingest.convert(spark, str(archive_dir), str(log_dir), strict=True)
    (archive_dir / "empty.npz").touch()
    (archive_dir / "wide.npz").write_bytes(npz(stars=np.ones((1, 3), int)))
    with pytest.raises(
        BadInputError,
        match=r"empty.npz\[\] is unreadable, wide.npz\[stars\] is bad_shape",
    ):
        ingest.convert(spark, str(archive_dir), str(log_dir), strict=True)
    assert read_output_lines(spark, log_dir) == ["1\t2"]


def decode(spark, **files: bytes):
    return archives.decode_archives(
        spark.createDataFrame(list(files.items()), "file_name string, content binary")
    )


def test_row_numbers_are_preserved_across_chunks(spark):
    pairs = np.arange(2 * archives.CHUNK_ROWS + 14).reshape(-1, 2)
    plays = archives.extract_archive_plays(
        decode(spark, long=npz(True, c=pairs, f=np.asfortranarray(pairs.astype(">u8"))))
    )
    match_counts = (
        plays.filter("user_id = 2 * row_no - 2 and item_id = user_id + 1")
        .groupBy("array_name")
        .count()
    )
    assert rows(match_counts) == [("c", len(pairs)), ("f", len(pairs))]


def test_any_corruption_marks_entire_archive_unreadable(spark):
    valid_archive = npz(
        first=np.array([[1, 2]]), second=np.full((4, 2), 0x4141414141414141)
    )
    member = zipfile.ZipFile(io.BytesIO(valid_archive)).read("second.npy")

    def make_archive(**members: bytes) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, content in members.items():
                archive.writestr(f"{name}.npy", content)
        return buffer.getvalue()

    corrupt_archives = {
        "checksum": valid_archive.replace(b"AAAA", b"AAAB", 1),
        "no arrays": make_archive(),
        "no header": make_archive(a=member, b=b"junk"),
        "short": make_archive(a=member, b=member[:-8]),
    }
    assert rows(decode(spark, **corrupt_archives)) == [
        (name, "", "unreadable", None, None, None) for name in corrupt_archives
    ]


def test_object_arrays_are_never_unpickled(spark, tmp_path):
    marker = tmp_path / "unpickled"

    class PicklePayload:
        def __reduce__(self):
            return Path.touch, (marker,)

    decoded = decode(
        spark,
        file=npz(
            notes=np.array([[PicklePayload(), 1]], object), pairs=np.array([[1, 2]])
        ),
    )
    assert rows(archives.summarize_archives(decoded)) == [
        ("file", "notes", "bad_type", None, None),
        ("file", "pairs", "ok", 1, 1),
    ]
    assert not marker.exists()
