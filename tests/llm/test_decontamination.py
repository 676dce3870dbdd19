from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from nightledger.llm import decontamination
from nightledger.llm.decontamination import decontaminate, mark_contamination
from nightledger.llm.reports import contamination_report
from tests.llm import corpora
from tests.llm.corpora import (
    tokenize_alphanumeric,
    documents,
    generate_words,
    read_rows,
    generate_text,
    write_corpus,
)

QUESTION = generate_words(1, 30)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[10:25])),
    (9, "Short, item!"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
]
ROWS = [
    (1, ", ".join(QUESTION).replace("g", "G")),
    (2, " ".join(QUESTION[:12])),
    (3, " ".join(QUESTION[12:])),
    (4, f"{generate_text(4, 247)} {' '.join(QUESTION[:13])}"),
    (5, f"{generate_text(5, 248)} {' '.join(QUESTION[:13])}."),
    (6, "a SHORT item, nameless"),
    (6, "a SHORT item, nameless"),
    (None, "short item"),
    (7, None),
    (8, ""),
    (9, generate_text(9, 100_000) + " short item"),
]


def reference_contamination_report(rows: list[tuple], items: list[tuple]) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    report = Counter()
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        report[
            doc_id,
            len(words),
            len(matched_positions),
            len(matched_ids),
            digest,
            is_contaminated,
        ] += 1
    return report


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def test_report_matches_reference_implementation(spark, sample_dir, tmp_path):
    rows = ROWS + read_rows(sample_dir, "documents", "doc_id", "text")
    items = BENCHMARK_ITEMS + read_rows(sample_dir, "benchmark", "item_id", "text")
    report = contamination_report(spark, write_corpus(tmp_path, rows, items)).collect()
    assert Counter(map(tuple, report)) == reference_contamination_report(rows, items)


def test_benchmark_sharding_does_not_change_results(spark):
    docs = documents(spark, ROWS)
    unsharded = mark_contamination(docs, benchmark(spark)).collect()
    sharded = mark_contamination(docs, benchmark(spark), shard_bytes=200).collect()
    assert sorted(map(repr, unsharded)) == sorted(map(repr, sharded))


def test_drops_contaminated_documents_and_removes_spans_below_threshold(spark):
    docs = documents(spark, ROWS).withColumnRenamed("lang", "contaminated")
    clean_docs = decontaminate(docs, benchmark(spark), cut_spans=True)
    assert clean_docs.columns == docs.columns
    rows = clean_docs.collect()
    assert {row.doc_id: row.text for row in rows} == {
        2: " ".join(QUESTION[:12]),
        5: generate_text(5, 248) + " .",
        7: None,
        8: "",
        9: generate_text(9, 100_000) + " ",
    }
    assert corpora.preserves_conflicting_columns(rows)


def test_hash_collision_is_not_a_match(spark, monkeypatch):
    build_index = decontamination._index

    def build_colliding_index(items, window_words):
        index = build_index(items, window_words)
        return index._replace(
            text=(index.text[0].replace(b"short", b"other"), *index.text[1:])
        )

    monkeypatch.setattr(decontamination, "_index", build_colliding_index)
    marked_docs = mark_contamination(
        documents(spark, [(1, "short item")]), benchmark(spark)
    )
    assert marked_docs.first().n_hit == 0


def test_handles_empty_corpus_or_benchmark(spark):
    assert decontaminate(documents(spark, []), benchmark(spark)).isEmpty()
    assert decontaminate(documents(spark, ROWS), benchmark(spark, [])).count() == len(
        ROWS
    )
