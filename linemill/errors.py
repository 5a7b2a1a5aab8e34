"""Exceptions raised by linemill jobs."""


class LinemillError(Exception):
    """Base class for all errors raised by this package."""


class BadInputError(LinemillError):
    """Raised when the input contains invalid records that the job is not allowed to skip."""


class OutputConflictError(LinemillError):
    """Raised when writing to a path would overwrite data that the job does not own."""


class JobsFailedError(LinemillError):
    """Raised when one or more jobs in a combined run fail."""
