"""String standardisation rules as Spark column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake import rules


def norm(col: Column | str) -> Column:
    """Trim spaces at both ends (spaces only, not tabs), then upper-case."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def collapse_whitespace(col: Column | str) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"\s+", " ")


def pick_or(value: Column, allowed: Iterable[str], fallback: str | None) -> Column:
    """Keep value when it is one of allowed, else the fallback (NULL value included)."""
    return F.when(value.isin(*allowed), value).otherwise(F.lit(fallback))


def currency_code(col: Column | str) -> Column:
    """Currency code: delete every character outside A-Z (case-sensitive), then norm.

    The deletion runs before upper-casing, so 'usd' becomes '' and 'US$D' becomes 'USD'.
    """
    c = F.col(col) if isinstance(col, str) else col
    return norm(F.regexp_replace(c, "[^A-Z]", ""))


def payment_method(col: Column | str, methods: Iterable[str] = rules.PAYMENT_METHODS) -> Column:
    """Transaction payment type: runs outside A-Z0-9 become '_', norm, then one of methods or OTHER."""
    c = F.col(col) if isinstance(col, str) else col
    return pick_or(norm(F.regexp_replace(c, "[^A-Z0-9]+", "_")), methods, "OTHER")
