from __future__ import annotations

import uuid

import corpus_pipeline
from nightledger import session
from nightledger.llm.tables import materialize_low_footprint
from tests.llm.corpora import documents, generate_text, write_corpus

FOOTER = "\nShare this page with your friends"
BENCHMARK_ITEM = generate_text(99, 30)
CLEAN_ROWS = [
    (n, generate_text(n, 80) + FOOTER, "small" if n < 2 else "large") for n in range(12)
]
EDGE_CASE_ROWS = [
    (None, generate_text(30, 80), "large"),
    *[(31, generate_text(31, 80), None)] * 2,
]
LOW_QUALITY_ROWS = [
    (20, None, "large"),
    (21, "", "large"),
    (22, "buy now " * 20_000, "large"),
]
NEAR_DUPLICATE_ROW = (23, generate_text(5, 79), "large")
CONTAMINATED_ROW = (24, f"{generate_text(24, 60)} {BENCHMARK_ITEM}", "large")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [(1, BENCHMARK_ITEM)])
    docs = documents(
        spark,
        [
            *CLEAN_ROWS,
            *EDGE_CASE_ROWS,
            *LOW_QUALITY_ROWS,
            NEAR_DUPLICATE_ROW,
            CONTAMINATED_ROW,
        ],
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_low_footprint(stage(spark, docs, data_dir))
        outputs.append(docs.collect())
    quality_filtered, line_deduped, doc_deduped, decontaminated, mixed = outputs

    def check_and_get_extra_ids(rows: list) -> list[int]:
        assert {row.doc_id for row in rows} >= {None, *range(12)}
        assert all(tuple(row.asDict()) == corpus_pipeline.COLUMNS for row in rows)
        return sorted(row.doc_id for row in rows if (row.doc_id or 0) >= 12)

    assert (
        check_and_get_extra_ids(quality_filtered)
        == check_and_get_extra_ids(line_deduped)
        == [23, 24, 31, 31]
    )
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert (
        check_and_get_extra_ids(doc_deduped),
        check_and_get_extra_ids(decontaminated),
    ) == ([24, 31], [31])
    assert {row.text for row in mixed} < {row.text for row in decontaminated}
    assert sum(row.doc_id == 31 for row in mixed) > 1


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()


def test_run_leaves_only_final_output_in_scratch_dir(spark, tmp_path, monkeypatch):
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(
        session, "scratch_folder", lambda *_: str(scratch_dir / uuid.uuid4().hex)
    )
    mixed = corpus_pipeline.run(spark, write_corpus(tmp_path, CLEAN_ROWS[2:]))
    assert sorted(row.doc_id for row in mixed.collect()) == list(range(2, 12))
    assert len(list(scratch_dir.iterdir())) == 1
    assert (tmp_path / "documents.parquet").exists()
