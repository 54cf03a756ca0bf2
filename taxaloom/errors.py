"""Exceptions for expected job failures. A job that raises one makes no further commits."""


class CurationError(Exception):
    """Base class for the library's errors."""


class MissingInput(CurationError):
    """A required table, file or column is missing."""


class IntegrityError(CurationError):
    """The change would violate a constraint on the stored table."""


class Refused(IntegrityError):
    """A sheet or a batch of edits was rejected, leaving the checklist unchanged."""


class WriteConflictError(CurationError):
    """The write conflicts with existing output or a concurrent job."""
