"""Exact arithmetic helpers.

Every rounded figure in the reports is a ratio of two exact quantities (sums of
decimals or row counts). Rounding a double can move a half-cent the wrong way,
and decimal division rounds at its own result scale before a second rounding,
so ratios are computed with integer arithmetic on decimals instead:

    round_half_away(n / d, k) = sign(n d) * floor((2 * 10^k * |n| + |d|) / (2 |d|)) / 10^k

The floor is taken with the exact decimal remainder, so the result is exact for
any magnitude that fits in 38 digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from ..schema import MONEY_TOTAL

# Working type for exact ratios: wide enough for sums at any realistic scale and
# with enough fraction digits for margins (4), discounts (3) and money (2).
_WORK = DecimalType(38, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """Cast to the exact working decimal."""
    return _col(c).cast(_WORK)


def round_div(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, as decimal(38, digits).

    NULL when either side is NULL or ``den`` is 0.
    """
    n = exact(num)
    d = exact(den)
    abs_d = F.abs(d)
    twice_d = F.when(abs_d != 0, abs_d * F.lit(2))
    x = F.abs(n) * F.lit(2 * 10**digits) + abs_d
    quotient = (x - x % twice_d) / twice_d
    magnitude = quotient * F.lit(Decimal(1).scaleb(-digits))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return signed.cast(DecimalType(38, digits))


def round_div_double(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """:func:`round_div` as the double nearest to the exact rounded decimal."""
    return round_div(num, den, digits).cast(DoubleType())


def mean(c: Column | str, digits: int, scale_by: int = 1) -> Column:
    """Rounded mean of the non-null values of ``c`` times ``scale_by``, as double.

    Used inside an aggregation: ``mean("profit_margin", 2, 100)`` is the
    average margin in percent to 2 places. NULL when there are no values.
    """
    total = F.sum(_col(c))
    if scale_by != 1:
        total = total * F.lit(scale_by)
    return round_div_double(total, F.count(_col(c)), digits)


def money_sum(c: Column | str) -> Column:
    """Sum of a money column as decimal(38,2); NULL when every value is NULL."""
    return F.sum(_col(c)).cast(MONEY_TOTAL)


def as_money(c: Column | str) -> Column:
    return _col(c).cast(MONEY_TOTAL)


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round an exact decimal half away from zero (Spark rounds decimals HALF_UP)."""
    return F.round(_col(c), digits)


def decimal_literal(value: float | int | str | Decimal) -> Column:
    """A literal taken as the exact decimal of its text, e.g. ``10`` or ``"2.5"``."""
    return F.lit(Decimal(str(value)))


def duckdb_round_div(num: str, den: str, digits: int) -> str:
    """DuckDB text for ``num / den`` rounded half away from zero, as DOUBLE.

    DuckDB divides decimals into doubles, so the oracle SQL uses the same
    integer formula as :func:`round_div` on HUGEINT values scaled by 10^6.
    """
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    scale = 10**digits
    return (
        f"(CASE WHEN {d} <> 0 THEN "
        f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
        f"((2 * {scale} * abs({n}) + abs({d})) // (2 * abs({d}))) END) / {scale}.0"
    )


def duckdb_round_div_decimal(num: str, den: str, digits: int) -> str:
    """:func:`duckdb_round_div` as DECIMAL(38, digits)."""
    return f"CAST({duckdb_round_div(num, den, digits)} AS DECIMAL(38,{digits}))"
