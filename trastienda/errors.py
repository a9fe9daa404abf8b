"""Custom exceptions raised by warehouse jobs."""


class WarehouseError(Exception):
    """Base class for this library's exceptions."""


class InputError(WarehouseError):
    """An input is missing or does not match the expected schema or format."""


class ConstraintViolation(WarehouseError):
    """A strict load found rows that violate a constraint. No data was written."""


class ConcurrentCommit(WarehouseError):
    """Another job committed to the same table first. The job is safe to retry."""
