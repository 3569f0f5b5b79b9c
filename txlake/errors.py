"""Exceptions that jobs raise explicitly, so a scheduler can distinguish them from unexpected crashes."""


class ReconciliationError(ValueError):
    """Two control totals that must match, such as input and output row counts, differ."""


class SchemaError(ValueError):
    """A required source column is missing, duplicated or has the wrong type."""


class MalformedFileError(ValueError):
    """A file can't be parsed because its record or field boundaries are ambiguous."""


class NotConvergedError(RuntimeError):
    """An iterative job reached its iteration limit before converging."""


def require_equal(description: str, expected: object, actual: object) -> None:
    """Raise ``ReconciliationError`` if a control total differs from its expected value."""
    if expected != actual:
        raise ReconciliationError(f"{description}: expected {expected}, found {actual}")
