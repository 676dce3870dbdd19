"""Synthetic bank dataset, small enough to compute every job's expected output by hand.

Client 1 changed phone numbers and is blacklisted, client 2's passport has expired, and client 3
was deleted from the source. Card C1 is used in Омск and then in Тверь, C3's account has expired,
and C4 is used after being deleted.
"""

from __future__ import annotations

from datetime import date

from tests.tables import (
    OPEN_END,
    parse_timestamp,
    make_sheet_rows,
    make_text_file_rows,
    make_transaction,
)

LONG_AGO = parse_timestamp("2023-01-01")
BORN = date(1980, 5, 5)
ALWAYS_VALID = (LONG_AGO, OPEN_END, "N")

_FIRST_CLIENT = (1, "Зорин", "Ян", "Ильич", BORN, "P1", None)
_LAST_DAY = parse_timestamp("2024-02-10")

SMALL_BANK = {
    "clients_hist": [
        (*_FIRST_CLIENT, "+1", LONG_AGO, parse_timestamp("2024-02-09 23:59:59"), "N"),
        (*_FIRST_CLIENT, "+2", parse_timestamp("2024-02-10"), OPEN_END, "N"),
        (2, "Горин", "Лев", None, BORN, "P2", _LAST_DAY, "+3", *ALWAYS_VALID),
        (3, "Ушла", "Яна", None, BORN, "P3", None, "+4", *ALWAYS_VALID),
    ],
    "accounts_hist": [
        ("A1", parse_timestamp("2024-03-15"), 1, *ALWAYS_VALID),
        ("A2", None, 2, *ALWAYS_VALID),
        ("A3", parse_timestamp("2024-01-31"), 3, *ALWAYS_VALID),
    ],
    "cards_hist": [
        ("C1 ", "A1", *ALWAYS_VALID),
        ("C2 ", "A2", LONG_AGO, parse_timestamp("2023-12-31 23:59:59"), "N"),
        ("C2 ", "A2", parse_timestamp("2024-01-01"), OPEN_END, "N"),
        ("C3 ", "A3", *ALWAYS_VALID),
        ("C4 ", "A9", LONG_AGO, parse_timestamp("2023-06-30"), "N"),
        *[("C4 ", "A9", parse_timestamp("2024-01-01"), OPEN_END, "Y")] * 2,
    ],
    "terminals_hist": [
        ("T1", "ATM", "Омск", "a", *ALWAYS_VALID),
        ("T2", "POS", "Тверь", "b", *ALWAYS_VALID),
    ],
    "fact_blacklist": [("P1", date(2024, 2, 11)), ("p-2", None)],
    "fact_transactions": [
        make_transaction("1", "2024-02-10 10:00", "10.00"),
        make_transaction("2", "2024-02-11 09:00", "20.00", terminal="T2"),
        make_transaction("3", "2024-02-10 12:00", "30.00", "C2", "PAYMENT"),
        make_transaction(
            "4", "2024-02-11 12:00", "40.00", "C3", "DEPOSIT", "REJECT", "T2"
        ),
        make_transaction("5", "2024-02-11 13:00", None, "C4", "payment", terminal="T9"),
    ],
    "load_marks": [
        ("BANK", table, parse_timestamp("2024-02-20"))
        for table in ("ACCOUNTS", "CLIENTS")
    ],
    "bank_clients": [
        (*_FIRST_CLIENT, "+2", LONG_AGO, parse_timestamp("2024-02-10")),
        (
            2,
            "Горин",
            "Лев",
            "Ильич",
            BORN,
            "P2",
            _LAST_DAY,
            None,
            LONG_AGO,
            parse_timestamp("2024-03-01 10:00"),
        ),
    ],
    "bank_accounts": [
        ("A1", parse_timestamp("2024-03-15"), 1, LONG_AGO, None),
        ("A2", None, 2, LONG_AGO, None),
        ("A5", None, 2, parse_timestamp("2024-03-01 11:00"), None),
    ],
    "bank_cards": [
        ("C1 ", "A1", LONG_AGO, None),
        ("C2 ", "A5", LONG_AGO, parse_timestamp("2024-03-01 12:00")),
        ("C4 ", "A9", None, None),
    ],
    "inbox_lines": [
        *make_text_file_rows(
            "transactions_01032024.txt",
            "6;2024-03-01 10:00:00;5,00;C1;PAYMENT;SUCCESS;T1",
            "1;2024-02-10 10:00:00;11,00;C1;WITHDRAW;SUCCESS;T1",
            "broken on purpose",
            "",
        ),
        *make_text_file_rows(
            "transactions_02032024.txt",
            "6;2024-03-01 10:00:00;5.0;C1;PAYMENT;REJECT;T2",
            "7;2024-02-28 10:00:00;7,00;C9;PAYMENT;SUCCESS;T1",
        ),
        *make_text_file_rows("archive/transactions_29022024.txt", "8;;;;;;"),
    ],
    "inbox_sheets": [
        *make_sheet_rows(
            "terminals_01032024.xlsx",
            ["T1", "ATM", "Омск", "a"],
            ["T2", "POS", "Уфа", "b"],
        ),
        *make_sheet_rows(
            "terminals_02032024.xlsx", ["T2", "POS", "Уфа", "b"], ["T3", "ATM", "nan"]
        ),
        *make_sheet_rows("passport_blacklist_01032024.xlsx", ["2024-03-01", "P3"]),
        *make_sheet_rows("passport_blacklist_02032024.xlsx"),
        *make_sheet_rows("terminals_30022024.xlsx", ["T1"]),
    ],
}
