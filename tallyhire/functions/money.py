"""Money and ratio expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def to_money(value: Column) -> Column:
    """Round to the cent, halves away from zero, as decimal(18,2).

    Decimal inputs round exactly.  Double inputs (amounts divided by an FX
    rate) round on their shortest decimal representation, which is what a
    person reading the number would round.
    """
    return F.round(value, 2).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Numerator / denominator as double; null when either side is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

