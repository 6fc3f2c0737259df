"""Non-retryable errors caused by the data itself."""


class DataError(Exception):
    """Input data or data already in the lake is missing or invalid."""


class MissingFileError(DataError):
    """A requested month has no complete file."""


class RejectedFileError(DataError):
    """A file is missing required columns (listed by month in ``lacking``) or has values invalid for their types."""

    def __init__(self, message: str, lacking: dict[str, list[str]] | None = None):
        super().__init__(message)
        self.lacking = lacking or {}


class ConstraintError(DataError):
    """A write would violate a table's not-null or key constraints."""


class WriterConflictError(DataError):
    """A batch job would write to a table owned by a stream, or vice versa."""


class ConvergenceError(DataError):
    """A model's solver reached its iteration limit before converging."""
