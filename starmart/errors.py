"""Exception types raised by starmart."""


class StarmartError(Exception):
    """Base class for all errors explicitly raised by this library."""


class EmptyInputError(StarmartError):
    """Raised when a job requires rows but its input is empty."""


class SchemaMismatchError(StarmartError):
    """Raised when input is unreadable or does not match the declared schema."""


class DuplicateKeyError(StarmartError):
    """Raised when multiple rows share a key that must be unique."""


class MissingOutputError(StarmartError):
    """Raised when the expected output of an upstream job is missing."""


class ConcurrentWriteError(StarmartError):
    """Raised when another writer committed to the same output first."""


class JobFailedError(StarmartError):
    """Raised when a job fails; subsequent jobs are not started."""
