"""Exact money arithmetic.

Amounts arrive as doubles holding whole cents. They are converted to
decimal(18,2) before any multiplication so that rounding is exact and half-up,
and sums stay decimal until the final cast to double.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake import rules

MONEY = "decimal(18,2)"
RATE = "decimal(4,3)"


def to_cents(col: Column | str) -> Column:
    """A double amount as an exact decimal(18,2), NULL where it does not fit."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def fx_rate(currency: Column | str, rates: Mapping[str, Decimal] = rules.FX_RATES_TO_AUD) -> Column:
    """Rate to AUD for a standardised currency code, NULL for an unknown code."""
    cur = F.col(currency) if isinstance(currency, str) else currency
    table = F.create_map(*[x for code, rate in rates.items() for x in (F.lit(code), F.lit(rate).cast(RATE))])
    return F.try_element_at(table, cur)


def amount_in_aud(amount: Column | str, rate: Column | str) -> Column:
    """amount x rate, rounded half up to cents, as decimal(18,2)."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.round(to_cents(amount) * r, 2).try_cast(MONEY)


def to_double(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def ratio_half_up(num: Column, den: Column, places: int = 2, factor: int = 1) -> Column:
    """factor x num / den rounded half up to places, as double; NULL when den is 0 or NULL.

    num is widened to decimal(24,2) and den to decimal(19,0); Spark then keeps 16
    fractional digits in the quotient, so rounding to 2 or 4 places is exact for
    any group smaller than 10^10 rows.
    """
    n = num.cast("decimal(24,2)")
    if factor != 1:
        n = (n * F.lit(factor)).cast("decimal(24,2)")
    d = den.cast("decimal(19,0)")
    return F.when(d != 0, F.round(n / d, places)).cast("double")
