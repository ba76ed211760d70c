"""Deterministic rounding that is unaffected by floating-point error or summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, rint, signum, try_divide

# Sums of `prorate` terms are accurate to this many places; later digits carry rounding error from repeating decimals.
_RELIABLE_DECIMAL_PLACES = 13


def _scaled_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    # Scaling before a single division keeps .5 ties exact for integers up to 2**52, and cannot overflow.
    return try_divide(numerator.cast("double") * 10**scale, denominator.cast("double"))


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integer columns, rounding ties away from zero. Returns null on division by zero."""
    quotient = _scaled_quotient(numerator, denominator, scale)
    return (quotient + signum(quotient) * 0.5).cast("long") / 10**scale


def ratio_half_even(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integer columns, rounding ties to even. Returns null on division by zero."""
    return (
        rint(_scaled_quotient(numerator, denominator, scale)).cast("long") / 10**scale
    )


def prorate(total: Column, weight: Column, total_weight: Column) -> Column:
    """Compute `total * weight / total_weight` as a decimal with scale 18, so sums are independent of row order."""
    rate = try_divide(total.cast("decimal(16,0)"), total_weight.cast("decimal(21,0)"))
    return rate.cast("decimal(27,22)") * weight.cast("decimal(14,0)")


def round_half_up(value: Column, scale: int) -> Column:
    """Round a sum of `prorate` terms, with ties away from zero."""
    return F.round(F.round(value, _RELIABLE_DECIMAL_PLACES), scale).cast("double")


def round_half_even(value: Column, scale: int) -> Column:
    """Round a sum of `prorate` terms or predictions, with ties to even."""
    return bround(F.round(value, _RELIABLE_DECIMAL_PLACES), scale).cast("double")
