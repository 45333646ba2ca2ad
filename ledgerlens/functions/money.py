"""Exact money arithmetic: decimal products rounded half up, returned as doubles.

Doubles are read at their shortest decimal form (2.675 stays 2.675) and
multiplied exactly, so rounding to cents does not depend on binary noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working precision for factors read from doubles: ten decimals, up to 10^10.
FACTOR_DECIMAL = "decimal(20,10)"
# Amounts of money and very large factors.
AMOUNT_DECIMAL = "decimal(38,10)"


def as_decimal(col: str | Column) -> Column:
    """A double as an exact decimal; null for NaN, infinities or overflow."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(FACTOR_DECIMAL)


def product_cents(a: str | Column, b: str | Column) -> Column:
    """a × b in exact decimal, rounded half up to cents, as a double; null if a factor is null, NaN or infinite.

    Factors from 10^10 on are multiplied with fewer decimals, and beyond 38 digits as doubles.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    wide = F.try_multiply(a.try_cast(AMOUNT_DECIMAL), b.try_cast(AMOUNT_DECIMAL))
    plain = a.cast("double") * b.cast("double")
    return F.coalesce(
        F.round(as_decimal(a) * as_decimal(b), 2).cast("double"),
        F.round(wide, 2).cast("double"),
        F.when(F.abs(plain) < float("inf"), plain),
    )


def exact_difference(a: str, b: str) -> Column:
    """a − b in exact decimal, as a double; amounts beyond 10^28 are subtracted as doubles."""
    exact = F.col(a).try_cast(AMOUNT_DECIMAL) - F.col(b).try_cast(AMOUNT_DECIMAL)
    return F.coalesce(exact.cast("double"), F.col(a) - F.col(b))


def sum_cents(col: str) -> Column:
    """Sum of a group's amounts, exact and rounded half up to cents; summed as doubles if one is beyond 10^28."""
    exact = F.col(col).try_cast(AMOUNT_DECIMAL)
    total = F.when(F.count(exact) == F.count(col), F.try_sum(exact))
    return F.coalesce(F.round(total, 2).cast("double"), F.round(F.sum(col), 2))


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round an exact decimal expression half up and return a double."""
    return F.round(value, scale).cast("double")
