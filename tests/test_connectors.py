"""Tests for the text file, workbook and database connectors, and the CLI that uses them."""

from __future__ import annotations

import zipfile
from datetime import date
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException

from nightledger import Warehouse, cli
from nightledger.model import CARDS
from nightledger.sources.database import read_source_table
from nightledger.sources.files import attach_inbox, read_text_files, read_workbooks
from nightledger.streaming import arrivals
from tests.compare import to_row_multiset
from tests.tables import parse_timestamp, make_df, settings, write_tables

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def write_workbook(path, *rows: str, shared: str = "") -> None:
    """Write a minimal XLSX workbook from row XML. Styles 1 and 2 are date formats."""
    parts = {
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}>
            <sheets><sheet name="data" r:id="rId7"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships>
            <Relationship Id="rId7" Target="worksheets/sheet3.xml"/></Relationships>""",
        "xl/styles.xml": f"""<styleSheet {_MAIN_XMLNS}>
            <numFmts><numFmt numFmtId="164" formatCode="DD.MM.YYYY"/></numFmts>
            <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs>
            </styleSheet>""",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared}</sst>",
        "xl/worksheets/sheet3.xml": f"""<worksheet {_MAIN_XMLNS}>
            <sheetData>{"".join(f"<row>{row}</row>" for row in rows)}</sheetData></worksheet>""",
    }
    with zipfile.ZipFile(path, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)


def make_inline_string_cells(*values: str) -> str:
    return "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)


def test_read_text_files_preserves_line_order_across_splits(spark, tmp_path):
    lines = [
        "header",
        *(f"строка {number}" if number % 7 else "" for number in range(3000)),
    ]
    lines += [""] * 9000 + ["last"]
    (tmp_path / "large.txt").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "old.txt").write_text("not read")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        rows = sorted(read_text_files(spark, str(tmp_path)).collect())
    assert [row.line for row in rows] == lines
    assert rows[0].line_no == 1 and len({row.line_no for row in rows}) == len(lines)


def test_read_workbooks_converts_cells_to_strings_and_preserves_columns(
    spark, tmp_path
):
    write_workbook(
        tmp_path / "book.xlsx",
        make_inline_string_cells("head"),
        '<c r="A2" s="1"><v>45352</v></c><c r="C2" t="s"><v>1</v></c><c r="D2"><v>17</v></c>',
        '<c r="A3" s="1"/>',
        '<c r="A4" s="2"><v>45352.75</v></c><c r="B4" t="s" s="1"><v>0</v></c>',
        shared="<si><t>plain</t></si><si><r><t>Ом</t></r><r><t>ск</t></r></si>",
    )
    assert sorted(map(tuple, read_workbooks(spark, str(tmp_path)).collect())) == [
        ("book.xlsx", 1, ["head"]),
        ("book.xlsx", 2, ["2024-03-01", None, "Омск", "17"]),
        ("book.xlsx", 3, ["2024-03-01 18:00:00", "plain"]),
    ]


def test_read_source_table_partitions_by_range_and_applies_schema(spark):
    # Only the reader is mocked; it returns uppercase column names, as databases do.
    rows = [
        ("C1 ", "A1", parse_timestamp("2020-01-01"), None),
        ("C2 ", None, parse_timestamp("2024-01-01 10:00"), None),
    ]
    source_df = make_df(spark, "bank_cards", rows).toDF(
        "CARD_NUM", "ACCOUNT", "CREATE_DT", "UPDATE_DT"
    )
    mock_spark = MagicMock()
    mock_options = mock_spark.read.format.return_value.options
    bounds_df = source_df.selectExpr("min(CREATE_DT)", "max(CREATE_DT)")
    mock_options.return_value.load.side_effect = [
        bounds_df,
        source_df.selectExpr("1 AS EXTRA", "*"),
    ]

    cards_df = read_source_table(mock_spark, "jdbc:example", CARDS, connections=3)
    assert cards_df.columns == ["card_num", "account", "create_dt", "update_dt"]
    assert to_row_multiset(cards_df) == dict.fromkeys(rows, 1)
    assert (
        mock_options.call_args.kwargs.items()
        >= {
            "dbtable": "BANK.CARDS",
            "lowerBound": "2020-01-01 00:00:00",
            "upperBound": "2024-01-01 10:00:00",
            "numPartitions": "3",
        }.items()
    )


def test_initial_nightly_run_loads_inbox_files(spark, tmp_path, capsys):
    timestamps = (parse_timestamp("2020-01-01"), None)
    data_dir = write_tables(
        tmp_path / "data",
        bank_cards=[("C1 ", "A1", *timestamps)],
        bank_accounts=[("A1", None, 1, *timestamps)],
        bank_clients=[(1, "Зорин", "Ян", "Ильич", None, "P1", None, "+1", *timestamps)],
    )
    inbox = tmp_path / "inbox"
    root = str(tmp_path / "warehouse")
    output = str(tmp_path / "report")
    inbox.mkdir()
    (inbox / "transactions_07052024.txt").write_text(
        "header\r\n1;2024-05-07 10:00:00;5,50;C1;PAYMENT;SUCCESS;T1\r\n"
    )
    write_workbook(
        inbox / "terminals_07052024.xlsx",
        make_inline_string_cells("id"),
        make_inline_string_cells("T1", "POS", "Омск"),
    )
    (inbox / "passport_blacklist_07052024.xlsx").write_bytes(
        b"PK, the rest is still on its way"
    )
    cli.main(["create", root, data_dir, "--empty"])
    run_args = [
        "run",
        "nightly_run",
        root,
        "--file-date",
        "2024-05-07",
        "--inbox",
        str(inbox),
    ]
    with pytest.raises(SystemExit):
        cli.main(run_args)
    assert "passport_blacklist_07052024.xlsx" in capsys.readouterr().err

    blacklist_row = make_inline_string_cells("2024-05-07", "P1")
    write_workbook(
        inbox / "passport_blacklist_07052024.xlsx",
        make_inline_string_cells("day"),
        blacklist_row,
    )
    cli.main([*run_args, "--output", output])
    assert to_row_multiset(spark.read.parquet(output)) == {
        (
            parse_timestamp("2024-05-07 10:00"),
            "P1",
            "Зорин Ян Ильич",
            "+1",
            "1",
            date(2024, 5, 7),
        ): 1
    }
    warehouse = attach_inbox(Warehouse.open(spark, root), str(inbox))
    assert (
        warehouse.read("inbox_lines").isEmpty()
        and warehouse.read("inbox_sheets").isEmpty()
    )


def test_streams_ingest_new_inbox_files(spark, tmp_path):
    inbox = tmp_path / "in box"
    root = str(tmp_path / "warehouse")
    inbox.mkdir()
    Warehouse.create(spark, root, write_tables(tmp_path / "data"))
    for day, city in ((1, "Омск"), (2, "Тверь")):
        lines = f"header\n7;;{day};;;;\n{day};;;;;;\n7;;9;;;;\n"
        (inbox / f"transactions_0{day}032024.txt").write_text(lines)
        (inbox / f"transactions_0{day}032024 [copy].txt").write_text(
            "header\n8;;;;;;\n"
        )
        write_workbook(
            inbox / f"terminals_0{day}032024.xlsx",
            make_inline_string_cells("id"),
            make_inline_string_cells("T1", "", city),
        )
        inserted_df = arrivals.stream_load_transactions(spark, root, inbox=str(inbox))
        history_df = arrivals.stream_terminal_history(spark, root, inbox=str(inbox))
    assert sorted(
        to_row_multiset(inserted_df.select("transaction_id", "amount")).elements()
    ) == [
        ("1", None),
        ("2", None),
        ("7", 1),
    ]
    assert dict(history_df.select("terminal_city", "effective_to").collect()) == {
        "Омск": "2024-03-01 23:59:59",
        "Тверь": "9999-12-31 00:00:00",
    }


def test_cli_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    jobs = dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    assert {"nightly_run", "fraud_cases", "stream_city_hop"} <= jobs.keys()
    assert all(description.endswith(".") for description in jobs.values())


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["nightly_run"], "needs --file-date"),
        (["fraud_cases", "--file-date", "2024-03-01"], "takes no --file-date"),
        (
            ["card_velocity_alerts", "--set", "limit=3"],
            "card_velocity_alerts has threshold",
        ),
        (
            ["card_portfolio_as_of", "--set", "time=yesterday"],
            "time: Invalid isoformat",
        ),
    ],
)
def test_cli_rejects_invalid_parameters(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "anywhere"])
    assert complaint in capsys.readouterr().err


def test_cli_passes_typed_parameters_to_job(spark, tangled_dir, tmp_path):
    overrides = [
        "--set",
        "learning_hours=2024-02-01,2024-02-15 06:00",
        "--set",
        "horizon=2",
    ]
    output = str(tmp_path / "forecast")
    cli.main(
        ["run", "hourly_volume_forecast", tangled_dir, *overrides, "--output", output]
    )
    hours = to_row_multiset(spark.read.parquet(output).select("hour_start"))
    assert hours == {
        (parse_timestamp("2024-02-15 06:00"),): 1,
        (parse_timestamp("2024-02-15 07:00"),): 1,
    }


def test_stream_loads_partially_uploaded_workbook_once_complete(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    root = Warehouse.create(spark, str(tmp_path / "warehouse"), data_dir).root
    workbook = tmp_path / "inbox" / "terminals_01032024.xlsx"
    workbook.parent.mkdir()
    write_workbook(
        workbook, make_inline_string_cells("id"), make_inline_string_cells("T1", "ATM")
    )
    content = workbook.read_bytes()
    workbook.write_bytes(content[: len(content) // 2])
    with pytest.raises(StreamingQueryException, match="not a complete workbook"):
        arrivals.stream_terminal_history(spark, root, inbox=str(workbook.parent))
    workbook.write_bytes(content)
    assert (
        arrivals.stream_terminal_history(
            spark, root, inbox=str(workbook.parent)
        ).count()
        == 1
    )
