"""Decimal arithmetic on monetary amounts, exact to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, ignoring nulls. Returns zero if there are no non-null values."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)
