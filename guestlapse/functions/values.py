"""Value expressions: null-aware rule tests and values shown as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(col: Column, is_double: bool) -> Column:
    """Integers plainly; doubles in shortest form with at least one decimal (5000.01, 12500.0)."""
    if not is_double:
        return col.cast("string")
    text = col.cast("string")
    # Spark writes very large or small doubles in E-notation; spell those out instead.
    plain = F.regexp_replace(col.cast("decimal(38,10)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(text.contains("E"), plain).otherwise(text)


def outside(col: Column, low, high) -> Column:
    """True when a non-null value lies outside the inclusive range; null values never fail."""
    return F.coalesce(~col.between(low, high), F.lit(False))


def not_in(col: Column, allowed) -> Column:
    """True when a non-null value is not exactly one of the allowed values."""
    return F.coalesce(~col.isin(*allowed), F.lit(False))


def above(col: Column, bound) -> Column:
    return F.coalesce(col > bound, F.lit(False))


def at_most(col: Column, bound) -> Column:
    return F.coalesce(col <= bound, F.lit(False))


def any_null(*cols: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def any_of(*conds: Column) -> Column:
    return reduce(lambda a, b: a | b, conds)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(ratio(num, den), F.lit(0.0))


def round_half_even(col: Column, places: int = 2) -> Column:
    return F.bround(col, places)


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the failed rules, in the given order, as an array (empty when all pass)."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())
