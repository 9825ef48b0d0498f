"""Deployment configuration: log and model paths, plus training and recommendation parameters."""

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path

from reelkin.errors import SettingsError
from reelkin.functions.hashing import NUM_BUCKETS, SEED
from reelkin.operators.ranking import DEFAULT_TOP_K


@dataclass(frozen=True)
class Settings:
    """Settings for the training and inference entry points.

    Attributes:
        log_path: the default text log to train on.
        model_location: where training saves the model and inference loads it from.
        watched_path, features_path: paths to an existing model's tables, for inference without `model_location`.
        num_buckets: the number of hash buckets in a user's feature vector.
        list_length: the number of items to recommend per user.
        seed: the random seed used to sample a user for a spot check.
        strict: whether a malformed line fails training instead of going to the rejects table.
    """

    log_path: str | None = None
    model_location: str | None = None
    watched_path: str | None = None
    features_path: str | None = None
    num_buckets: int = NUM_BUCKETS
    list_length: int = DEFAULT_TOP_K
    seed: int = SEED
    strict: bool = False

    def __post_init__(self):
        for field in fields(self):
            if not isinstance(getattr(self, field.name), field.type):
                raise SettingsError(
                    f"{field.name} cannot be {getattr(self, field.name)!r}"
                )
        if min(self.num_buckets, self.list_length) < 1:
            raise SettingsError("num_buckets and list_length must be positive")

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file whose keys match the attribute names."""
        try:
            return cls(**tomllib.loads(Path(path).read_text()))
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(
                f"cannot use the settings in {path}: {error}"
            ) from error

    def required(self, name: str) -> str:
        """Return the named setting, raising `SettingsError` if it is not set."""
        value = getattr(self, name)
        if value is None:
            raise SettingsError(f"{name} is not set")
        return value
