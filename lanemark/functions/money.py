"""Exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source system stores every amount divided by 10,000.
STORED_UNIT = 10_000

AMOUNT_TYPE = "decimal(28,2)"
TOTAL_TYPE = "decimal(38,2)"

# Limit the exponent's length because Spark raises on extreme exponents, even in try_cast.
_NUMBER_PATTERN = r"^ *\+?(\d++\.?\d*+|\.\d++)([eE][+-]?0*\d{1,4})? *\z"
_ZERO_PATTERN = r"^ *\+?(0++\.?0*+|\.0++)[eE][+-]?\d++ *\z"
_MAX_FACTOR_DECIMALS = 4


def parse_amount(text: Column) -> Column:
    """Parse an unsigned decimal, rounding half up to scale 10. Return null if invalid or over 18 integer digits."""
    return (
        F.when(text.rlike(_ZERO_PATTERN), "0")
        .when(text.rlike(_NUMBER_PATTERN), text)
        .try_cast("decimal(28,10)")
    )


def eur_factor(
    currency: Column,
    eur_rates: Iterable[tuple[str, Decimal]],
    unknown_currency: Literal["null", "as_eur"],
) -> Column:
    """Return the factor that converts a stored amount to its actual value in EUR.

    The exchange rate and storage unit are combined into one factor with five integer digits and the scale the rates
    need. The product then fits Spark's 38-digit precision, whereas two multiplications would silently reduce the scale.
    """
    factors = [(code, _rate_to_factor(code, rate)) for code, rate in eur_rates]
    known_factors = [
        F.when(currency == code, f"{factor:f}") for code, factor in factors
    ]
    default_factor = F.lit(str(STORED_UNIT) if unknown_currency == "as_eur" else None)
    scale = max([0, *(-factor.as_tuple().exponent for _, factor in factors)])
    return F.coalesce(
        *(
            factor.cast(f"decimal({5 + scale},{scale})")
            for factor in (*known_factors, default_factor)
        )
    )


def _rate_to_factor(code: str, rate: Decimal) -> Decimal:
    factor = Decimal(rate * STORED_UNIT).normalize()
    if not 0 < factor < 100_000 or -factor.as_tuple().exponent > _MAX_FACTOR_DECIMALS:
        raise ValueError(
            f"the rate of {code} must lie between 0 and 10 and have at most eight decimals: {rate}"
        )
    return factor


def to_cents(amount: Column, result_type: str = AMOUNT_TYPE) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2).cast(result_type)


def mean_in_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents (ties away from zero), or null if the count is zero.

    Decimal division also rounds, so a quotient just below a half cent could be rounded up twice. Subtracting the
    remainder first makes the quotient an exact multiple of 0.001, which avoids double rounding.
    """
    remainder = F.try_mod(total, count * F.lit(Decimal("0.001")))
    return to_cents(F.try_divide(total - remainder, count))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def total_or_zero(amount: Column | str) -> Column:
    """Sum an amount column to two decimal places, returning 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)
