"""Exceptions that fail a job with an actionable error message."""


class ColumnContractError(ValueError):
    """A table or file is missing required columns or has them in the wrong order."""


class NotFittedError(ValueError):
    """A stage was used before being fitted on training data."""


class MissingInputError(FileNotFoundError):
    """A required file, report or saved scorer is missing."""


class OutputValidationError(ValueError):
    """A result failed validation before export."""
