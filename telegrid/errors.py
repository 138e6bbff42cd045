"""Exceptions that callers can handle."""


class TelegridError(Exception):
    """Base class for all telegrid exceptions."""


class MissingDataError(TelegridError):
    """Required channels, labels or training windows are missing from the input."""


class ModelError(TelegridError):
    """A saved model is incomplete or incompatible with its input."""


class StorageError(TelegridError):
    """A directory is not configured, or contains another job's output."""
