"""Warehouse table schemas and the four SCD Type 2 dimensions."""

from __future__ import annotations

from dataclasses import dataclass

_SOURCE_TIMESTAMP_FIELDS = "create_dt timestamp_ntz, update_dt timestamp_ntz"
_VALIDITY_FIELDS = (
    "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
)
_FILE_FIELDS = "file_name string, file_date date"
_ACCOUNT_FIELDS = "account string, valid_to timestamp_ntz, client bigint"
_CARD_FIELDS = "card_num string, account string"
_CLIENT_FIELDS = (
    "client_id bigint, last_name string, first_name string, patronymic string, "
    "date_of_birth date, passport_num string, passport_valid_to timestamp_ntz, phone string"
)
_TERMINAL_FIELDS = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"

# Read-only input tables, populated by upstream systems.
INPUT_TABLES = {
    "inbox_lines": "file_name string, line_no bigint, line string",
    "inbox_sheets": "file_name string, row_no bigint, cells array<string>",
    "bank_accounts": f"{_ACCOUNT_FIELDS}, {_SOURCE_TIMESTAMP_FIELDS}",
    "bank_cards": f"{_CARD_FIELDS}, {_SOURCE_TIMESTAMP_FIELDS}",
    "bank_clients": f"{_CLIENT_FIELDS}, {_SOURCE_TIMESTAMP_FIELDS}",
    # The next night's snapshots of the bank tables. Only needed by jobs that span two nights.
    "bank_accounts_next": f"{_ACCOUNT_FIELDS}, {_SOURCE_TIMESTAMP_FIELDS}",
    "bank_cards_next": f"{_CARD_FIELDS}, {_SOURCE_TIMESTAMP_FIELDS}",
    "bank_clients_next": f"{_CLIENT_FIELDS}, {_SOURCE_TIMESTAMP_FIELDS}",
}

# Tables that persist warehouse state between nightly runs.
STORED_TABLES = {
    "accounts_hist": f"{_ACCOUNT_FIELDS}, {_VALIDITY_FIELDS}",
    "cards_hist": f"{_CARD_FIELDS}, {_VALIDITY_FIELDS}",
    "clients_hist": f"{_CLIENT_FIELDS}, {_VALIDITY_FIELDS}",
    "terminals_hist": f"{_TERMINAL_FIELDS}, {_VALIDITY_FIELDS}",
    "fact_transactions": (
        "transaction_id string, transaction_date timestamp_ntz, amount decimal(18,2), "
        "card_num string, oper_type string, oper_result string, terminal string"
    ),
    "fact_blacklist": "passport_num string, entry_dt date",
    "load_marks": "schema_name string, table_name string, max_update_dt timestamp_ntz",
}

# Tables that jobs append to or merge into. They read as empty until they are first written.
MAINTAINED_TABLES = {
    "consumed_files": _FILE_FIELDS,
    "corrected_files": _FILE_FIELDS,
    "withdrawn_files": _FILE_FIELDS,
    "quarantine": "file_name string, row_no bigint, reason string, content string",
    "fraud_report": (
        "event_dt timestamp_ntz, passport string, fio string, phone string, "
        "event_type string, report_dt date"
    ),
    "fraud_findings": (
        "transaction_id string, event_dt timestamp_ntz, card_num string, "
        "event_type string, report_dt date"
    ),
    "landing_ledger": "file_name string, file_date date, run_no int, landed_rows bigint",
}

SCHEMAS = INPUT_TABLES | STORED_TABLES | MAINTAINED_TABLES

TRANSACTION_VALUE_COLUMNS = (
    "transaction_date",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)
TRANSACTION_COLUMNS = ("transaction_id", *TRANSACTION_VALUE_COLUMNS)


@dataclass(frozen=True)
class Dimension:
    """A slowly changing dimension (SCD Type 2).

    Nightly change detection handles nulls asymmetrically. For the ``notices_clearing`` attribute,
    value-to-null counts as a change but null-to-value does not. For all others it is the reverse.
    """

    name: str
    source_schema: str
    key: str
    attributes: tuple[str, ...]
    notices_clearing: str
    key_is_padded: bool = False
    key_may_be_null: bool = False

    @property
    def history(self) -> str:
        return f"{self.name}_hist"

    @property
    def source(self) -> str:
        return f"bank_{self.name}"

    @property
    def next_source(self) -> str:
        return f"{self.source}_next"

    @property
    def source_table(self) -> str:
        """The source table name used in ``load_marks`` and in audits."""
        return self.name.upper()

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    @property
    def history_columns(self) -> tuple[str, ...]:
        return (*self.columns, "effective_from", "effective_to", "deleted_flg")


ACCOUNTS = Dimension(
    name="accounts",
    source_schema="BANK",
    key="account",
    attributes=("valid_to", "client"),
    notices_clearing="valid_to",
)
CARDS = Dimension(
    name="cards",
    source_schema="BANK",
    key="card_num",
    attributes=("account",),
    notices_clearing="account",
    key_is_padded=True,
)
CLIENTS = Dimension(
    name="clients",
    source_schema="BANK",
    key="client_id",
    attributes=(
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
    notices_clearing="last_name",
)
TERMINALS = Dimension(
    name="terminals",
    source_schema="XLSX",
    key="terminal_id",
    attributes=("terminal_type", "terminal_city", "terminal_address"),
    notices_clearing="terminal_type",
    key_may_be_null=True,
)

BANK_DIMENSIONS = (ACCOUNTS, CARDS, CLIENTS)
DIMENSIONS = (*BANK_DIMENSIONS, TERMINALS)
