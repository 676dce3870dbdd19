"""Compare reports that have a SQL equivalent against it, using the sample corpus plus edge cases."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightledger.llm import reports, reports_sql
from tests.compare import assert_matches_sql
from tests.llm.corpora import read_rows, generate_text, write_corpus

REPORTS = {
    reports.quality_report: reports_sql.QUALITY_VERDICTS_SQL,
    reports.contamination_report: reports_sql.CONTAMINATION_SQL,
    reports.near_duplicate_report: reports_sql.NEAR_DUPLICATE_GROUPS_SQL,
    reports.url_report: reports_sql.URL_VERDICTS_SQL,
}

EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, "Short ITEM"),
    (-4, "short\titem"),
    (-4, "same id"),
]
EDGE_CASE_DOCUMENTS += [
    (None, generate_text(1, 90)),
    *[(-5, generate_text(1, 90))] * 2,
    (-6, generate_text(1, 85)),
]
EDGE_CASE_BENCHMARK_ITEMS = [
    (-1, None),
    (-2, "?!"),
    (None, "item"),
    *[(-3, "short, item")] * 2,
]
EDGE_CASE_PAGES = [
    (-1, None),
    (-2, "net/"),
    (-3, "http://A.org/Login?"),
    *[(None, "x://NET/")] * 2,
]


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    page_ids, urls = zip(
        *EDGE_CASE_PAGES, *read_rows(sample_dir, "pages", "page_id", "url")
    )
    pq.write_table(
        pa.table({"page_id": page_ids, "url": urls}), data_dir / "pages.parquet"
    )
    return write_corpus(
        data_dir,
        EDGE_CASE_DOCUMENTS + read_rows(sample_dir, "documents", "doc_id", "text"),
        EDGE_CASE_BENCHMARK_ITEMS
        + read_rows(sample_dir, "benchmark", "item_id", "text"),
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, corpus_dir, report):
    assert_matches_sql(report(spark, corpus_dir), corpus_dir, REPORTS[report])
