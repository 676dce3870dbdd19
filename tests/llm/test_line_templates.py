from __future__ import annotations

from collections import Counter

import pytest

from nightledger.llm.line_templates import drop_recurring_lines, find_recurring_lines
from nightledger.llm.reports import line_dedup_report
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    generate_words,
    read_rows,
    generate_text,
    write_corpus,
)


def make_page_lines(n: int) -> list[str]:
    author, topic = generate_words(n, 2)
    return [
        f"Posted by {author} in the  section {topic} on day {n}",
        f"Posted by {generate_text(100 + n, 8)}",
        "",
        f"{n} {2 * n} {3 * n}",
        "Accept all cookies",
    ]


def test_templates_mask_variable_fields_and_exclude_dissimilar_lines_in_same_leaf(
    spark,
):
    rows = [(n, "\n".join(make_page_lines(n))) for n in range(5)] + [
        (9, "only here\n" * 20)
    ]
    recurring_lines = find_recurring_lines(
        documents(spark, rows), min_documents=5
    ).collect()
    assert Counter(
        (row.line_no, row.template, row.n_documents) for row in recurring_lines
    ) == {
        (0, "Posted by <*> in the section <*> on day <*>", 5): 5,
        (4, "Accept all cookies", 5): 5,
    }


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_drops_recurring_lines_from_all_but_first_document(spark):
    long_text = "\n".join(
        f"{word} stays\nAccept all cookies" for word in generate_words(0, 10_000)
    )
    pages = [(n, "\n".join(make_page_lines(n))) for n in (1, 2, 3, 3)]
    edge_cases = [
        (3, "another text\nunder that id"),
        (4, None),
        (5, ""),
        (None, "no id"),
    ]
    docs = documents(spark, [*pages, *edge_cases, (6, long_text)])
    cleaned = drop_recurring_lines(docs, min_documents=3).collect()
    expected = [(*row, 0) for row in (pages[0], *edge_cases)]
    expected += [(n, "\n".join(make_page_lines(n)[1:4]), 2) for n in (2, 3, 3)]
    expected.append((6, long_text.replace("\nAccept all cookies", ""), 10_000))
    assert Counter((r.doc_id, r.text, r.n_dropped_lines) for r in cleaned) == Counter(
        expected
    )
    assert corpora.preserves_conflicting_columns(cleaned)


def test_keep_first_false_drops_recurring_lines_from_all_documents(spark):
    docs = documents(spark, [(1, "menu\none"), (2, "menu")])
    cleaned = drop_recurring_lines(docs, keep_first=False, min_documents=2)
    assert dict(cleaned.select("doc_id", "text").collect()) == {1: "one", 2: ""}


def test_drops_frequent_lines_and_keeps_unique_lines_in_sample(spark, sample_dir):
    def count_documents_per_line(rows) -> Counter:
        return Counter(
            line for row in rows for line in set(row[1].split("\n")) if line.strip()
        )

    before = count_documents_per_line(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    after = count_documents_per_line(line_dedup_report(spark, sample_dir).collect())
    frequent_lines = [line for line, count in before.items() if count >= 10]
    unique_lines = [line for line, count in before.items() if count == 1]
    assert frequent_lines and all(after[line] <= 1 for line in frequent_lines)
    assert sum(after[line] for line in unique_lines) > 0.99 * len(unique_lines)


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert line_dedup_report(spark, write_corpus(tmp_path, [])).isEmpty()
