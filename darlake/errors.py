"""Exceptions that callers can handle."""


class MissingInputError(FileNotFoundError):
    """Raised when a required table, snapshot or saved model does not exist yet."""


class TooFewRowsError(ValueError):
    """Raised when too few complete listings remain for training."""
