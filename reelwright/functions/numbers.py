"""Rounding, ratios and rating arithmetic."""

from reelwright.settings import MAX_RATING, MIN_RATING

# Floating-point sums depend on summation order, so scores are compared at this precision.
COMPARISON_DECIMALS = 9


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even in double precision. Values too large to have a fractional part are left unchanged."""
    return f"if(abs({value}) < 1e16, rint(({value}) * 1e{decimals}) / 1e{decimals}, {value})"


def round_for_comparison(value: str) -> str:
    """Round a score to the precision used for threshold checks and sorting."""
    return round_half_even(value, COMPARISON_DECIMALS)


def descending_sort_key(value: str) -> str:
    """Return a key that puts the highest score first when sorted in ascending order."""
    return f"-{round_for_comparison(value)}"


def is_finite(value: str) -> str:
    """Check that a value is not null, NaN or infinite."""
    return f"({value} IS NOT NULL AND {value} > double('-inf') AND {value} < double('inf'))"


def ratio(numerator: str | int, denominator: str | int) -> str:
    """Divide two values, returning null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def ratio_or_zero(numerator: str | int, denominator: str | int) -> str:
    """Divide two values, returning 0 if either is null or the denominator is zero."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return ratio(f"100D * ({part})", total)


def harmonic_mean(first: str, second: str) -> str:
    """Return the harmonic mean of two non-negative values, or 0 if both are 0."""
    return ratio_or_zero(f"2 * ({first}) * ({second})", f"({first}) + ({second})")


def clip_rating(value: str) -> str:
    """Clip a non-null prediction to the valid rating range."""
    return f"greatest({MIN_RATING}D, least({MAX_RATING}D, {value}))"
