"""Exceptions that callers can act on. The CLI prints them without a traceback."""


class FactlakeError(Exception):
    """Base class for all errors raised by this library."""


class ConfigurationError(FactlakeError):
    """The session or job configuration is invalid."""


class MissingInputError(FactlakeError):
    """A required table, folder or upstream stage is missing."""


class InvalidInputError(FactlakeError):
    """The input exists but is invalid and must not be loaded."""


class InvalidArgumentError(FactlakeError, ValueError):
    """A query or job received an invalid argument."""


class SchemaChangeError(FactlakeError):
    """An append would change a column's type or add a column of an unsupported type."""


class ConcurrentWriteError(FactlakeError):
    """Another job committed to the same table first; none of this job's writes were published."""
