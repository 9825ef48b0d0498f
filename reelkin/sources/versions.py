"""Versioned storage with atomic commits.

A location contains numbered version directories and, under ``_commits``, one small record per committed
version. Readers follow the latest commit, so they see either the old result or the new one, never a mix,
even if a writer is interrupted. This module never deletes data; `list_unused_versions` reports what
a retention job can remove. Each location supports only one writer at a time.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelkin.concurrency import run_concurrently
from reelkin.errors import StorageError
from reelkin.sources.files import SharedPath
from reelkin.sources.scratch import new_scratch_path


@dataclass
class Version:
    """A single version of the data at a location.

    Attributes:
        label: a tag assigned by the writer, such as a batch name.
        schemas: the DDL schema of each table, keyed by table name.
        details: additional metadata recorded by the writer for readers.
        needs: the names of older versions whose files this version still references.
    """

    location: str
    number: int
    name: str
    label: str
    schemas: dict[str, str] = field(default_factory=dict)
    details: dict[str, Any] = field(default_factory=dict)
    needs: list[str] = field(default_factory=list)

    def path(self, subpath: str) -> str:
        """Return the full path of the table or files at `subpath` within this version."""
        return f"{self.location}/{self.name}/{subpath}"

    def write(self, **tables: DataFrame) -> None:
        """Write Parquet tables to this uncommitted version and record their schemas."""
        spark = next(iter(tables.values())).sparkSession
        run_concurrently(
            spark,
            *(
                partial(table.write.parquet, self.path(name))
                for name, table in tables.items()
            ),
        )
        self.schemas.update(
            {name: table.schema.toNullable().toDDL() for name, table in tables.items()}
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table saved by `write`."""
        if name not in self.schemas:
            raise StorageError(f"{self.location} holds no table called {name!r}")
        return spark.read.schema(self.schemas[name]).parquet(self.path(name))


def _get_commits_path(spark: SparkSession, location: str) -> SharedPath:
    return SharedPath(spark, f"{location}/_commits")


def _encode_label(label: str) -> str:
    """Hash an arbitrary label into a filename-safe string, so its commits can be found with a single listing."""
    return hashlib.sha256(label.encode()).hexdigest()[:32]


def find_latest_version(
    spark: SparkSession, location: str, label: str | None = None
) -> Version | None:
    """Return the latest committed version at `location`, optionally filtered by `label`, or None if not found."""
    commits_dir = _get_commits_path(spark, location)
    latest = commits_dir.names(
        "*.json" if label is None else f"*-{_encode_label(label)}.json", last=1
    )
    return (
        Version(location, **json.loads((commits_dir / latest[0]).read_text()))
        if latest
        else None
    )


def get_current_version(
    spark: SparkSession, location: str, label: str | None = None
) -> Version:
    """Return the result of `find_latest_version`, raising `StorageError` if no version is found."""
    version = find_latest_version(spark, location, label)
    if version is None:
        raise StorageError(
            f"nothing complete is stored at {location}"
            + (f" as {label!r}" if label else "")
        )
    return version


@contextmanager
def new_version(
    spark: SparkSession, location: str, label: str = "full"
) -> Iterator[Version]:
    """Yield an empty version to write to, and commit it only if the block succeeds."""
    previous = find_latest_version(spark, location)
    number = previous.number + 1 if previous else 1
    version = Version(
        location, number, f"v{number:010d}-{uuid.uuid4().hex[:12]}", label
    )
    yield version
    if find_latest_version(spark, location) != previous:
        raise StorageError(f"another job has written to {location} in the meantime")
    commits_dir = _get_commits_path(spark, location)
    commit_record = {
        key: value for key, value in asdict(version).items() if key != "location"
    }
    pending_path = commits_dir / f"{version.name}.pending"
    pending_path.create(json.dumps(commit_record))
    pending_path.rename(commits_dir / f"{number:010d}-{_encode_label(label)}.json")


def list_unused_versions(spark: SparkSession, location: str) -> list[str]:
    """List the directories of superseded and abandoned versions, excluding any that may still be in progress."""
    current = get_current_version(spark, location)
    in_use = {current.name, *current.needs}
    return [
        f"{location}/{name}"
        for name in SharedPath(spark, location).names("v" + "[0-9]" * 10 + "-*")
        if name not in in_use and int(name[1:11]) <= current.number
    ]


def replace_tables(location: str | None, **tables: DataFrame) -> Version:
    """Atomically replace the data at `location` with these Parquet tables. If it is None, use a scratch path."""
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, location or new_scratch_path(spark, "result")) as version:
        version.write(**tables)
    return version


def read_table(spark: SparkSession, location: str, name: str = "data") -> DataFrame:
    """Read a table from the current version at `location`."""
    return get_current_version(spark, location).read(spark, name)


def replace_table(table: DataFrame, location: str | None) -> DataFrame:
    """Atomically replace the data at `location` with a single table and return it reloaded from storage."""
    return replace_tables(location, data=table).read(table.sparkSession, "data")
