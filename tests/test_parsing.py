"""Tests for parsing file names, text lines and sheet cells. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from nightledger.sources.inbox import (
    BLACKLIST_FILES,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    with_file_date,
)
from nightledger.sources.parsing import (
    parse_blacklist,
    parse_terminals,
    parse_transactions,
    stage_terminals,
)
from tests.compare import to_row_multiset
from tests.tables import parse_timestamp, make_df, make_sheet_rows, make_text_file_rows

BATCH_DATE = date(2024, 3, 1)


def parse_transaction_lines(spark, *lines):
    lines_df = make_df(
        spark,
        "inbox_lines",
        make_text_file_rows(TRANSACTION_FILES.file_name(BATCH_DATE), *lines),
    )
    return parse_transactions(with_file_date(lines_df, TRANSACTION_FILES))


def make_dated_sheet_df(spark, file_kind, *rows):
    return with_file_date(
        make_df(
            spark,
            "inbox_sheets",
            make_sheet_rows(file_kind.file_name(BATCH_DATE), *rows),
        ),
        file_kind,
    )


def test_accepts_only_exact_file_names_with_valid_dates(spark):
    file_names = [
        "transactions_29022024.txt",
        "transactions_29022023.txt",
        "transactions_01010000.txt",
        "transactions_1032024.txt",
        "transactions_01032024.txt\n",
        "transactions_01032024.TXT",
        "transactions_01032024.txt.tmp",
        "transactions_01032024 (1).txt",
        "transactions_٠١٠٣٢٠٢٤.txt",
        "archive/transactions_01032024.txt",
    ]
    files_df = make_df(spark, "file_name string", [(name,) for name in file_names])
    assert to_row_multiset(with_file_date(files_df, TRANSACTION_FILES)) == {
        (file_names[0], date(2024, 2, 29)): 1
    }


def test_valid_lines_are_cast_without_trimming_or_unquoting(spark):
    parsed = parse_transaction_lines(
        spark,
        '007;2024-03-10 02:30:00;-12,5; C1 ;"a;b";T1',
        "8;;9999999999999999.99;;;;",
        "",
    )
    assert to_row_multiset(parsed.good.drop("file_name", "line_no", "file_date")) == {
        (
            "007",
            parse_timestamp("2024-03-10 02:30"),
            Decimal("-12.50"),
            " C1 ",
            '"a',
            'b"',
            "T1",
        ): 1,
        ("8", None, Decimal("9999999999999999.99"), None, None, None, None): 1,
    }
    assert parsed.rejected.isEmpty()


def test_invalid_lines_are_rejected_with_first_matching_reason(spark):
    expected_reasons = {
        "1;;;;;": "field_count",
        "1;bad;;;;;;": "field_count",
        "1;2024-03-01;bad;;;;": "date",
        "1;2024-03-01T10:00:00;;;;;": "date",
        "1;2024-03-01 23:59:60;;;;;": "date",
        "1;2024-03-01 10:00:00\n;;;;;": "date",
        "1;;1e3;;;;": "amount",
        "1;;+1;;;;": "amount",
        "1;;1,;;;;": "amount",
        "1;;1\n;;;;": "amount",
        "1;;12345678901234567;;;;": "amount",
    }
    rejected_df = parse_transaction_lines(spark, *expected_reasons).rejected
    assert dict(rejected_df.select("content", "reason").collect()) == expected_reasons


def test_blacklist_rejects_only_non_empty_invalid_dates(spark):
    rows = (["2024-02-01", "nan", "ignored"], ["", " P1"], [], ["NaT", "P2"])
    parsed = parse_blacklist(make_dated_sheet_df(spark, BLACKLIST_FILES, *rows))
    assert set(to_row_multiset(parsed.good.drop("file_date"))) == {
        ("nan", date(2024, 2, 1)),
        (" P1", None),
        (None, None),
    }
    assert to_row_multiset(parsed.rejected.drop("file_name")) == {
        (5, "date", '["NaT","P2"]'): 1
    }


def test_parse_and_stage_terminals_handle_missing_values_differently(spark):
    rows = (["T1", "POS"], ["T1", "nan", "Омск"], ["None", "ATM"], [""])
    sheets_df = make_dated_sheet_df(spark, TERMINAL_FILES, *rows)
    parsed = parse_terminals(sheets_df)
    assert to_row_multiset(parsed.good) == {
        (BATCH_DATE, "T1", None, "Омск", None, 2, True): 1
    }
    reasons = dict(parsed.rejected.select("row_no", "reason").collect())
    assert reasons == {2: "superseded", 4: "missing_id", 5: "missing_id"}
    assert set(
        to_row_multiset(
            stage_terminals(sheets_df).good.select("terminal_id", "terminal_type")
        )
    ) == {
        ("T1", "nan"),
        ("None", "ATM"),
        (None, None),
    }
