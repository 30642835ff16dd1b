"""Errors that require operator action. The failed step commits no changes."""


class StrongroomError(Exception):
    """Base class for all Strongroom errors."""


class ModelError(StrongroomError):
    """Raised when a model is inconsistent or does not match its source."""


class MissingTableError(StrongroomError):
    """Raised when a required table is missing from a job's input directory."""


class NullKeyError(StrongroomError):
    """Raised when a strict load encounters a null in a key column."""


class LoadOrderError(StrongroomError):
    """Raised when a load is not newer than existing loads and would corrupt the vault history."""


class ArrivalError(StrongroomError):
    """Raised when streamed rows belong to an unknown delivery or one loaded without them."""


class MartBlockedError(StrongroomError):
    """Raised when a strict mart build encounters division by zero or numeric overflow."""


class ConcurrentWriteError(StrongroomError):
    """Raised when another writer commits to the warehouse first."""
