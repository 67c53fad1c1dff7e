"""Prevalence rates and their labels, map categories and confidence intervals."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map category labels, and the lower bounds of the second and third categories.
CATEGORY_LABELS = ("<1%", "1-5%", ">5%")
CATEGORY_BOUNDS = (0.01, 0.05)
# Suffix for rate labels that have no confidence interval.
NO_INTERVAL_SUFFIX = " (-)"
RATE_DIGITS = 6


def _round_scaled_half_even(value: Column, scale: float) -> Column:
    """Round the exact product ``value * scale`` to the nearest integer, with ties to even.

    The floating-point product can end in exactly .5 even when the exact product does not. Splitting
    the value into high and low parts (Dekker, 1971) recovers the product's rounding error, whose
    sign breaks these false ties.
    """
    product = value * scale
    shifted = value * float(2**27 + 1)
    high = shifted - (shifted - value)
    error = (high * scale - product) + (value - high) * scale
    is_tie = F.abs(product - F.rint(product)) == 0.5
    return F.rint(F.when(is_tie, product + F.signum(error) * 0.5).otherwise(product))


def round_exact(value: Column, digits: int) -> Column:
    """Round a double using its exact binary value, as Python does: 0.15 -> 0.1, 0.25 -> 0.2.

    Spark's ``round`` and ``bround`` use the decimal representation, so both round 0.15 to 0.2.
    """
    if not 0 <= digits <= 11:
        raise ValueError("digits must be from 0 to 11")
    scale = 10.0**digits
    needs_rounding = F.abs(value) < 2**53 / scale
    return F.when(
        needs_rounding, _round_scaled_half_even(value, scale) / scale
    ).otherwise(value)


def has_rate(cases: Column, pop: Column) -> Column:
    """Check whether a rate can be computed from the counts. The rate may exceed 1."""
    return (pop > 0) & (cases >= 0)


def is_proportion(cases: Column, pop: Column) -> Column:
    """Check whether the counts form a valid proportion, between 0 and 1 inclusive."""
    return has_rate(cases, pop) & (cases <= pop)


def prevalence_rate(cases: Column, pop: Column, digits: int = RATE_DIGITS) -> Column:
    """Return ``cases / pop`` rounded to ``digits`` decimals, or null if the counts are invalid."""
    return F.when(has_rate(cases, pop), round_exact(F.try_divide(cases, pop), digits))


def rate_label(rate: Column) -> Column:
    """Format a non-negative rate with one decimal place and no interval, e.g. ``0.3 (-)``."""
    integer_part = F.floor(rate)
    tenths = _round_scaled_half_even(rate - integer_part, 10.0).cast("long")
    units = integer_part + (tenths == 10).cast("long")
    return F.concat(units, F.lit("."), tenths % 10, F.lit(NO_INTERVAL_SUFFIX))


def rate_category(
    rate: Column,
    bounds: Sequence[float] = CATEGORY_BOUNDS,
    labels: Sequence[str] = CATEGORY_LABELS,
) -> Column:
    """Return the label of the bucket containing ``rate``. Lower bounds are inclusive."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("there must be one label more than there are bounds")
    category = F.when(rate >= bounds[-1], labels[-1])
    for bound, label in zip(bounds, labels):
        category = category.when(rate < bound, label)
    return category


def wilson_interval(
    cases: Column, pop: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval, starting at 0 for rate 0 and ending at 1 for rate 1."""
    centre = cases + z * z / 2
    margin = z * F.sqrt(cases * ((pop - cases) / pop) + z * z / 4)
    return (
        F.when(cases == 0, 0.0).otherwise((centre - margin) / (pop + z * z)),
        F.when(cases == pop, 1.0).otherwise((centre + margin) / (pop + z * z)),
    )
