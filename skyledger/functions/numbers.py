"""Exact decimal arithmetic and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger import schemas

_SUM = "decimal(38,18)"


def mean_as_double(total: Column, count: Column) -> Column:
    """``double(sum) / count``; NULL when nothing was counted."""
    return F.try_divide(total.cast("double"), count)


def exact_array_mean(values: Column) -> Column:
    """Exact decimal mean of an array of doubles; NULL for an empty array.

    Each double is taken at its shortest decimal text (the cast goes through
    that text), summed and divided at 18 places, far beyond the 3 places the
    mean is rounded to.
    """
    total = F.aggregate(
        values,
        F.lit(0).cast(_SUM),
        lambda acc, x: (acc + x.cast(_SUM)).cast(_SUM),
    )
    return F.when(F.size(values) > 0, total / F.size(values).cast("decimal(10,0)"))


def round_half_even(value: Column, places: int = 3) -> Column:
    """Round half to even at ``places`` and store as decimal(18,6)."""
    return F.bround(value, places).cast(schemas.MEASURE)


def fixed_five_decimals(coordinate: Column) -> Column:
    """A coordinate rounded half to even to exactly five decimals, plain text.

    A negative coordinate that rounds to zero keeps its sign, as fixed-point
    formatting of the exact value does.
    """
    rounded = F.bround(coordinate, 5).cast("decimal(10,5)")
    text = rounded.cast("string")
    return F.when((coordinate < 0) & (rounded == 0), F.concat(F.lit("-"), text)).otherwise(text)


def shortest_double_text(coordinate: Column) -> Column:
    """The shortest decimal text of a coordinate converted to double, '.0' for whole numbers.

    A decimal(9,6) has at most 15 significant digits, so the double nearest to
    it prints back as that decimal with trailing zeros removed; no shorter
    text maps to the same double.
    """
    text = F.regexp_replace(coordinate.cast("string"), r"0+$", "")
    return F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)
