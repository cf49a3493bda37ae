"""Exceptions and warnings that callers can handle."""


class DataError(ValueError):
    """The input violates a constraint that the job depends on. Nothing was published."""


class TableExistsError(FileExistsError):
    """The target table already exists and overwriting it was not requested."""


class MissingTableError(FileNotFoundError):
    """A required table does not exist."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified the same table first. Nothing was published; retry the job."""


class ConvergenceWarning(UserWarning):
    """An iterative fit reached its iteration limit without converging. The result is usable but approximate."""
