"""User-facing exceptions for problems that can be fixed without reading a stack trace."""


class ShelfcastError(Exception):
    """Base class for all errors this library raises for invalid inputs."""


class InputError(ShelfcastError):
    """Raised when a table is missing, lacks a required column, has a column of the wrong type or has no usable rows."""


class OptionError(ShelfcastError, ValueError):
    """Raised when a job option is out of range or a week start date is not a Monday."""


class ModelNotFoundError(ShelfcastError):
    """Raised when a required model has not been saved or exported."""
