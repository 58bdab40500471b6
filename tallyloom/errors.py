"""Exceptions raised by ledger jobs."""


class LedgerError(Exception):
    """Base class for this library's exceptions."""


class SourceError(LedgerError):
    """The input is missing or does not match the ledger format."""


class InvalidRecordsError(LedgerError):
    """The ledger has invalid records, and the error policy does not allow skipping them."""


class IntegrityError(LedgerError):
    """Tables about to be published violate a key constraint or fail reconciliation."""


class WarehouseNotFoundError(LedgerError):
    """No warehouse has been published at the given path."""


class ConcurrentWriteError(LedgerError):
    """A concurrent job published first. Nothing was changed, so it is safe to retry."""
