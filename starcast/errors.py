"""Exception raised when a job's data fails validation."""


class DataCheckError(RuntimeError):
    """Raised when a table fails a consistency check, to avoid reporting incorrect results."""
