"""Registry of jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelkin.plans import (
    catalogue,
    estimates,
    evaluation,
    features,
    ingest,
    learning,
    maintenance,
    neighbors,
    recommendations,
    serving,
    training,
)
from reelkin.streaming import answers, counts, trends

_MODULES = [
    ingest,
    training,
    serving,
    recommendations,
    features,
    neighbors,
    catalogue,
    maintenance,
    evaluation,
    learning,
    estimates,
    counts,
    answers,
    trends,
]

# A job is any public function defined in these modules whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
