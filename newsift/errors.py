"""Exceptions that callers can handle."""


class NewsiftError(Exception):
    """Base class for all errors explicitly raised by the library."""


class SettingsError(NewsiftError, ValueError):
    """A setting is unknown, missing or out of range."""


class InputError(NewsiftError, ValueError):
    """An input is missing or does not match the expected schema or format."""


class TrainingDataError(NewsiftError, ValueError):
    """No model can be fitted: a class is absent, or the vocabulary is empty."""


class ModelNotFoundError(NewsiftError, LookupError):
    """The requested model is missing or was only partially saved."""
