"""Exception types for failures that callers may need to handle separately."""


class ColumnMismatchError(ValueError):
    """Raised when an input's columns do not match the expected schema."""


class UnreadableValueError(ValueError):
    """Raised when a strict conversion cannot parse a value."""


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer modified a table while this write was being prepared."""


class InputChangedError(RuntimeError):
    """Raised when a job cannot resume because its input has changed."""
