"""Numeric parsing of hand-entered text, and arithmetic that uses null for all missing values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    exp,
    least,
    lit,
    log,
    percentile,
    rint,
    signum,
    stddev_pop,
    translate,
    try_divide,
    when,
)

from traywise.functions.text import trimmed

# A cast alone would also accept "12d", "0x1p3", "nan" and "inf".
DECIMAL_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"

# Formatting characters to strip before parsing. A percent sign does not rescale the value.
AMOUNT_SYMBOLS = ",$"
METRIC_SYMBOLS = ",$%"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse trimmed text as a finite double; null unless it is a plain decimal number."""
    return finite_or_null(when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse trimmed text as an int, accepting integral floats such as "7.0"."""
    value = parse_decimal(text)
    return when(value == rint(value), value.try_cast("int"))


def parse_amount(value: Column, text: Column) -> Column:
    """Return a cell's dollar or tray amount, falling back to parsing text such as "$1,250.50"."""
    return _parse_numeric_cell(value, text, AMOUNT_SYMBOLS)


def parse_metric(value: Column, text: Column) -> Column:
    """Parse a report metric like ``parse_amount``, but also accept percentages ("4.5%" is 4.5)."""
    return _parse_numeric_cell(value, text, METRIC_SYMBOLS)


def _parse_numeric_cell(value: Column, text: Column, symbols: str) -> Column:
    return coalesce(
        finite_or_null(value), parse_decimal(trimmed(translate(text, symbols, "")))
    )


def negate(value: Column) -> Column:
    """Negate a double without turning 0.0 into -0.0."""
    return lit(0.0) - value


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def round_to_log_grid(value: Column, step: float) -> Column:
    """Round to the nearest point on a logarithmic grid with relative spacing ``step``; 0 stays 0."""
    magnitude = exp(rint(log(F.abs(value)) / step) * step)
    return when(value == 0, 0.0).otherwise(signum(value) * magnitude)


def deterministic_percentile(value: Column, fractions: float | list[float]) -> Column:
    """Compute percentiles for a group of any size, with a relative error of up to 0.05%.

    An exact percentile keeps a count per distinct value. Rounding to a logarithmic grid keeps the
    cardinality low at any scale and, unlike a quantile sketch, is independent of row order.
    """
    return percentile(round_to_log_grid(value, 0.001), fractions)


def is_non_constant(value: Column | str) -> Column:
    """Check whether a group's values differ. Avoids variance, which rounding can make nonzero."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation of null-free columns; null if either column is constant."""
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        is_non_constant(x) & is_non_constant(y),
        signum(corr) * least(F.abs(corr), lit(1.0)),
    )
