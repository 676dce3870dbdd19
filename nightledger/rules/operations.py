"""Helpers for processing transactions as a time-ordered sequence of operations per card."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from nightledger.operators.slices import HOT_OPERATIONS_THRESHOLD, TimeSlices

# The standard values of oper_type.
PAYMENT = "PAYMENT"
WITHDRAWAL = "WITHDRAW"
DEPOSIT = "DEPOSIT"
CASH_OPERATIONS = (WITHDRAWAL, DEPOSIT)
OPERATION_TYPES = (PAYMENT, *CASH_OPERATIONS)


def filter_card_operations(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-null card number and timestamp, which ordering requires."""
    return transactions.filter(
        col("card_num").isNotNull() & col("transaction_date").isNotNull()
    )


def card_slices(operations: DataFrame) -> TimeSlices:
    """Compute the time slices that split hot keys, such as fleet cards, across tasks."""
    return TimeSlices.measure(
        operations, "card_num", "transaction_date", HOT_OPERATIONS_THRESHOLD
    )


def is_successful() -> Column:
    return col("oper_result") == "SUCCESS"


def rejected() -> Column:
    return col("oper_result") == "REJECT"
