"""Helpers for measuring the shuffle file disk usage of a local Spark session."""

import os
import time
from collections.abc import Callable
from contextlib import suppress


def _get_shuffle_file_sizes(spark) -> dict[str, int]:
    sizes = {}
    for root in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ):
        for dirpath, _, filenames in os.walk(root.getPath()):
            for name in filenames:
                with suppress(FileNotFoundError):
                    sizes[name] = os.path.getsize(f"{dirpath}/{name}")
    return {name: size for name, size in sizes.items() if name.endswith(".data")}


def track_shuffle_bytes(spark) -> Callable[[], int]:
    """Return a function that reports the total bytes in shuffle files created after this call."""
    existing_files = _get_shuffle_file_sizes(spark)
    return lambda: sum(
        size
        for name, size in _get_shuffle_file_sizes(spark).items()
        if name not in existing_files
    )


def wait_until_below(get_shuffle_bytes: Callable[[], int], threshold: int) -> bool:
    """Return whether usage drops below `threshold` bytes within 10 seconds. Spark deletes shuffle files asynchronously."""
    deadline = time.monotonic() + 10
    while get_shuffle_bytes() >= threshold and time.monotonic() < deadline:
        time.sleep(0.1)
    return get_shuffle_bytes() < threshold
