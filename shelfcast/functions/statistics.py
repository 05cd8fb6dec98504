"""Statistical constants, aggregates and tail probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    java_method,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

# Standard normal critical value for a two-sided 95% interval.
Z_95 = 1.959964

# The ratio of a normal distribution's standard deviation to its median absolute deviation.
MAD_TO_STD = 1.4826

SIGNIFICANCE = 0.05


def is_finite(value: Column) -> Column:
    """Return whether a number is neither infinite nor NaN; null for null input."""
    return F.abs(value.cast("double")) < float("inf")


def has_multiple_values(value: Column) -> Column:
    """Aggregate: whether the group has at least two distinct values.

    Merging partial moments can give a constant column a tiny nonzero variance; this check is exact.
    """
    return F.min(value) < F.max(value)


def sample_std(value: Column) -> Column:
    """Aggregate: the sample standard deviation; exactly 0 if constant, null for a single value."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def pearson_correlation(left: Column, right: Column) -> Column:
    """Aggregate: the correlation over rows where both are non-null; null if either is constant.

    The built-in ``corr`` fails on a constant column in ANSI mode.
    """
    x = when(right.isNotNull(), left)
    y = when(left.isNotNull(), right)
    coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(has_multiple_values(x) & has_multiple_values(y), coefficient)


def chi_squared_sf(statistic: Column, dof: Column) -> Column:
    """Compute the chi-squared survival function using Spark's bundled Commons Math."""
    upper_tail = java_method(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        dof / 2.0,
        statistic / 2.0,
    )
    return when(statistic.isNotNull() & (dof > 0), upper_tail.cast("double"))


def significance_flag(pvalue: Column, level: float = SIGNIFICANCE) -> Column:
    """Return 1 if the p-value is below ``level``, otherwise 0 (including for null)."""
    return when(pvalue < level, 1).otherwise(0)


def stationarity_label(flag: Column) -> Column:
    """Map a stationarity flag to ``stationary`` or ``non-stationary``."""
    return when(flag == 1, "stationary").otherwise("non-stationary")
