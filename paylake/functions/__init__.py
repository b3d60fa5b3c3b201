"""Column expressions shared by the operators (all built-in Spark functions)."""

from paylake.functions.money import amount_in_aud, fx_rate, ratio_half_up, to_cents, to_double
from paylake.functions.text import (
    collapse_whitespace,
    currency_code,
    norm,
    payment_method,
    pick_or,
)

__all__ = [
    "amount_in_aud",
    "collapse_whitespace",
    "currency_code",
    "fx_rate",
    "norm",
    "payment_method",
    "pick_or",
    "ratio_half_up",
    "to_cents",
    "to_double",
]
