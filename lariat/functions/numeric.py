"""Scalar and aggregate expressions on doubles."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Uses a range check for Parquet predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), as_column(value))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def zero_below(value: ColumnOrName, tolerance: float) -> Column:
    """Replace nulls and values with magnitude below `tolerance` with exactly 0, to remove rounding error."""
    return F.when(F.abs(value) >= tolerance, as_column(value)).otherwise(0.0)


def square(value: ColumnOrName) -> Column:
    """Return the squared value."""
    return as_column(value) * as_column(value)


def root_mean_square(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the root mean square (RMS)."""
    return F.sqrt(F.avg(square(value)))


def soft_threshold(value: Column, threshold: Column | float) -> Column:
    """Shrink a value towards 0 by `threshold`, clamping at 0 (the proximal operator of the L1 norm)."""
    return F.when(
        F.abs(value) > threshold, value - F.signum(value) * threshold
    ).otherwise(0.0)


def floor_divide(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    return F.call_function(
        "div", as_column(value) - F.pmod(value, F.lit(divisor)), F.lit(divisor)
    )
