"""Exceptions raised by Reelkin jobs."""


class ReelkinError(Exception):
    """Base class for this package's exceptions."""


class BadInputError(ReelkinError):
    """A job in strict mode encountered an invalid log line, archive or array."""


class StorageError(ReelkinError):
    """A stored table is missing, incomplete or malformed, or cannot be replaced."""


class SettingsError(ReelkinError):
    """A setting is missing or has an invalid value."""
