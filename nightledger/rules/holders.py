"""Cardholder lookups on the operational tables, and passport blacklist lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nightledger.functions.text import bare_card
from nightledger.operators.joins import lookup_join
from nightledger.session import materialize
from nightledger.sources.warehouse import TableReader


def listings(blacklist: DataFrame) -> DataFrame:
    """Return one row per blacklisted passport, with its earliest entry date as ``listed_on``."""
    return blacklist.groupBy("passport_num").agg(F.min("entry_dt").alias("listed_on"))


def with_blacklist_flag(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``listed``: whether the row's passport is on the blacklist. It is never null."""
    passports = (
        blacklist.select("passport_num").distinct().withColumn("listed", lit(True))
    )
    return lookup_join(df, passports, "passport_num").withColumn(
        "listed", col("listed").isNotNull()
    )


def cards_with_accounts(tables: TableReader) -> DataFrame:
    """Inner-join current cards to accounts; return padded ``card_num``, ``valid_to``, ``client_id``."""
    cards = tables.read("bank_cards").select("card_num", "account")
    accounts = tables.read("bank_accounts").selectExpr(
        "account", "valid_to", "client AS client_id"
    )
    return lookup_join(cards, accounts, "account", "inner").drop("account")


def materialize_client_cards(tables: TableReader, clients: DataFrame) -> DataFrame:
    """Materialize the distinct client rows per unpadded ``card_num``, for joining to the facts."""
    cards = cards_with_accounts(tables).select("client_id", bare_card())
    return materialize(lookup_join(cards, clients, "client_id", "inner").distinct())
