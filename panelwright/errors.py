"""Errors raised by the library."""


class DataError(ValueError):
    """Raised when the input is empty, exceeds a size limit, or fails strict validation."""
