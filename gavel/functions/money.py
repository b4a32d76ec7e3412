"""Money columns: ``decimal(19,4)``, rounded half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.schemas import MONEY


def money(col: Column) -> Column:
    """Round an exact decimal expression to 4 places (halves away from zero)."""
    return F.round(col, 4).cast(MONEY)


def money_lit(value) -> Column:
    """A money literal."""
    return F.lit(str(Decimal(value))).cast(MONEY)


def ratio_decimal(col: Column) -> Column:
    """A ratio held as a double, as the exact decimal its shortest text names."""
    return col.cast("decimal(20,10)")
