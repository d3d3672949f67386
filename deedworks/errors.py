"""Errors raised by the library."""


class InputError(ValueError):
    """Raised when an input is missing, lacks a required column or fails validation."""
