"""Ratios, rounding and confidence intervals that are safe to use on empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95 = 1.96


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching the optional condition, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round the double half to even and scale back, so 23/40 gives 0.57.

    Spark's ``round`` and ``bround`` use the decimal representation instead and give 0.58.
    """
    scale = 10**decimals
    return F.rint(value * scale) / scale


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage rounded to one decimal for reports, or null if the denominator is 0."""
    return round_half_even(F.try_divide(numerator, denominator) * 100, 1)


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval for ``successes / trials``."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    denominator = trials + z * z
    return (
        F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator),
        F.when(successes == trials, 1.0).otherwise((centre + margin) / denominator),
    )
