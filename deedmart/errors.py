"""Failures that a caller can act on. The command line turns each into a message and exit status 1."""


class DeedmartError(Exception):
    """Base class of every failure raised on purpose by this package."""


class MissingInputError(DeedmartError):
    """A source, extract, table or warehouse that a job needs does not exist."""


class MissingColumnError(DeedmartError):
    """The data lacks a column that was asked for."""


class ConfigurationError(DeedmartError):
    """The session or the rules are not set up the way a job needs."""


class CheckFailedError(DeedmartError):
    """Data failed at least one check."""


class StorageError(DeedmartError):
    """A file could not be read, or could not be put in place because another writer got there first."""
