"""Spark jobs for a card issuer's nightly warehouse loads and fraud reports."""

from nightledger.session import build_session
from nightledger.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
