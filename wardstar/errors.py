"""Errors that callers of the library are expected to handle."""

from collections.abc import Sequence


class WardstarError(Exception):
    """Base class for all library-specific errors."""


class ConfigError(WardstarError):
    """A source config or setting is missing or invalid."""


class MissingInputError(WardstarError):
    """A required input does not exist or was only partially written."""


class ChangedInputError(WardstarError):
    """A file was overwritten after a stream had already ingested it."""


class ConvergenceError(WardstarError):
    """An iterative fit did not converge within its tolerance."""


class InvalidRequestError(WardstarError):
    """A query specifies an invalid filter, sort, limit or pagination cursor."""


class QualityError(WardstarError):
    """Data quality checks failed; `failures` holds the result of each failed check."""

    def __init__(self, failures: Sequence[object]):
        self.failures = list(failures)
        super().__init__("; ".join(map(str, self.failures)))
