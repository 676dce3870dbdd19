"""Column expressions for monetary amounts, which are always stored as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, replace, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def parse_amount(text: Column) -> Column:
    """Parse an amount with a comma or point as the decimal separator; return null if invalid."""
    well_formed = text.rlike(r"\A-?[0-9]{1,16}([,.][0-9]{1,2})?\z")
    return when(well_formed, replace(text, lit(","), lit(".")).try_cast(AMOUNT_TYPE))


def total(amount: Column | str = "amount") -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def log_amount() -> Column:
    """Return the log-scaled absolute amount, ``log1p(abs(amount))``."""
    return log1p(F.abs(col("amount").cast("double")))
