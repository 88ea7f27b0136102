"""Exceptions that callers are expected to handle."""


class ReelwrightError(Exception):
    """Base class for errors raised by this package."""


class MissingInputError(ReelwrightError):
    """A required table or stored output does not exist."""


class MissingColumnsError(ReelwrightError):
    """An input table is missing a required column."""


class ConcurrentReleaseError(ReelwrightError):
    """Another run published to the same store first; this run published nothing."""


class QualityGateError(ReelwrightError):
    """Too few records remain after cleaning to continue processing."""


class EmptyLoadError(ReelwrightError):
    """A load produced no movies or no ratings."""
