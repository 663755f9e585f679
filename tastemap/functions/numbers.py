"""Numeric column expressions that never raise on invalid input, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def finite_or_null(expression: str) -> Column:
    """Return the value of a SQL expression, or null if it is NaN or infinite."""
    return expr(f"if(abs({expression}) < double('inf'), {expression}, NULL)")


def is_finite_vector(column: str, size: int) -> Column:
    """Check whether an array has exactly ``size`` values, none null, NaN or infinite. Never returns null."""
    return expr(
        f"(array_size({column}) = {size} AND forall({column}, x -> abs(x) < double('inf'))) IS TRUE"
    )


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero.

    Depending on summation order, a mean that is exactly halfway can come out one ULP short.
    Rounding to ten decimals first prevents that floating-point error from changing the result.
    """
    return F.round(F.round(value, 10), decimals)


def uniform_from_id(column: str, *seeds: int) -> Column:
    """Hash the ID and seeds to a uniform pseudo-random number in the open interval (0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    key = ", ".join([*map(str, seeds), f"`{column}`"])
    return expr(f"(shiftrightunsigned(xxhash64({key}), 12) + 0.5D) / {1 << 52}D")
