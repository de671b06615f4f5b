"""Sums and ratios that match decimal arithmetic on the original feed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

_FIXED_POINT_SCALE = 1e6
_MAX_FIXED_POINT_VALUE = 2.0**53 / _FIXED_POINT_SCALE
# A quotient of doubles has a relative error of at most 2**-51. Scaling it up by twice that makes exact ties
# round away from zero. Other quotients are too far from a tie to be affected unless the numerator, in units
# of its last decimal place and scaled for rounding, exceeds 10**14.
_ROUNDING_TIE_FACTOR = 1 + 2.0**-50


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _split_fixed_point(value: Column | str) -> tuple[Column, Column]:
    """Split a number into integer millionths, which sum exactly as doubles, and a remainder.

    Values outside the fixed-point range are returned entirely in the remainder.
    """
    number = _to_column(value).cast("double")
    millionths = F.when(
        F.abs(number) < _MAX_FIXED_POINT_VALUE, F.rint(number * _FIXED_POINT_SCALE)
    ).when(number.isNotNull(), 0.0)
    return millionths, number - millionths / _FIXED_POINT_SCALE


def exact_sum(value: Column | str) -> Column:
    """Sum doubles so that values with up to six decimal places give the same total in any row order."""
    millionths, remainder = _split_fixed_point(value)
    return F.sum(millionths) / _FIXED_POINT_SCALE + F.sum(remainder)


def exact_difference(left: Column | str, right: Column | str) -> Column:
    """Subtract in fixed point to avoid cancellation error between nearly equal doubles."""
    left_millionths, left_remainder = _split_fixed_point(left)
    right_millionths, right_remainder = _split_fixed_point(right)
    return (left_millionths - right_millionths) / _FIXED_POINT_SCALE + (
        left_remainder - right_remainder
    )


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with zero."""
    return zero_if_null(amount).cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum an amount and cast to ``MONEY_TYPE``. The result is null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TYPE)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_divide(
    numerator: Column | str, denominator: Column | str, otherwise: float | None = 0.0
) -> Column:
    """Return the unrounded quotient if the denominator is positive, else ``otherwise``."""
    denominator = _to_column(denominator).cast("double")
    return F.when(
        denominator > 0, _to_column(numerator).cast("double") / denominator
    ).otherwise(otherwise)


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    *,
    times: int = 1,
    places: int = 2,
    otherwise: float | None = 0.0,
) -> Column:
    """Multiply the :func:`safe_divide` result by ``times`` and round half away from zero, matching decimal rounding."""
    scaled = safe_divide(numerator, denominator, otherwise) * float(times * 10**places)
    # Adding 0.0 normalises the -0.0 produced by rounding a tiny negative quotient.
    return F.rint(scaled * _ROUNDING_TIE_FACTOR) / float(10**places) + 0.0


def bit_mask(index_expr: str) -> Column:
    """Return a 64-bit mask with only the bit at ``index_expr`` modulo 64 set."""
    return F.expr(f"shiftleft(1L, CAST({index_expr} & 63 AS int))")
