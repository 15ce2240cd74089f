"""Price expressions: rounding to instrument digits, sides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_digits(x: Column, digits: Column) -> Column:
    """Round ``x`` to ``digits`` decimals, halves away from zero.

    ``round`` needs a constant scale, so the value is scaled by ``10^digits``,
    rounded to an integer and scaled back.
    """
    scale = F.pow(F.lit(10.0), digits.cast("double"))
    return F.round(x * scale, 0) / scale


def side_of_type(position_type: Column) -> Column:
    """``buy`` for position type 0, ``sell`` for 1."""
    return F.when(position_type == 0, F.lit("buy")).when(position_type == 1, F.lit("sell"))


def closing_side(position_type: Column) -> Column:
    """The side that closes a position: sell closes a buy (0), buy closes a sell (1)."""
    return F.when(position_type == 0, F.lit("sell")).when(position_type == 1, F.lit("buy"))
