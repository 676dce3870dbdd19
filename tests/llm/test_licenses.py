from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from nightledger.llm.licenses import (
    KEY_PHRASES,
    TEMPLATES,
    LicenseTemplate,
    scan_licenses,
)
from nightledger.llm.reports import license_report
from tests.llm.corpora import (
    tokenize_alphanumeric,
    documents,
    read_rows,
    generate_text,
    write_corpus,
)


def reference_license_report(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize_alphanumeric(text)
    positions = []
    labels = set()
    for label, phrase in KEY_PHRASES:
        phrase_words = phrase.split()
        for start in range(len(words)):
            if words[start : start + len(phrase_words)] == phrase_words:
                positions.append(start)
                labels.add(label)
    position_bounds = min(positions, default=None), max(positions, default=None)
    return (
        doc_id,
        len(words),
        len(positions),
        *position_bounds,
        ",".join(sorted(labels)),
    )


def test_key_phrases_match_reference_search(spark, sample_dir, tmp_path):
    fragments = ["Under the", "MIT", "license,", "CC-BY", "nc", "cc"]
    fragments += ["apache license", "version 2.0", "é"]
    rng = random.Random(6)
    rows = [(-n, " ".join(rng.choices(fragments, k=n))) for n in range(10, 200)]
    rows += [(-1, None), (-2, ""), (-3, "cc by"), (-4, "nc"), *[(None, "cc by nc")] * 2]
    rows += [(-5, generate_text(1, 100_000) + " under the MIT license")]
    rows += read_rows(sample_dir, "documents", "doc_id", "text")
    report = license_report(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(row[:6] for row in report) == Counter(
        reference_license_report(*row) for row in rows
    )
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.85 <= row.score <= 1 if row.labels else row.score == 0


def test_filters_keep_all_blocks_meeting_threshold(spark):
    rng = random.Random(7)

    def generate_skewed_text(n_words: int) -> str:
        return " ".join(rng.choices("abcdef", [8, 5, 3, 2, 1, 1], k=n_words))

    templates = [LicenseTemplate(str(n), generate_skewed_text(n)) for n in range(2, 15)]
    rows = [(n, generate_skewed_text(n)) for n in range(90)]
    expected = set()
    for doc_id, text in rows:
        for start in range(0, doc_id, 14):
            block_bigrams = set(pairwise(text.split()[start : start + 29]))
            for label, template in templates:
                template_bigrams = set(pairwise(template.split()))
                if 10 * len(block_bigrams & template_bigrams) >= 7 * len(
                    template_bigrams
                ):
                    expected.add(
                        (
                            doc_id,
                            start,
                            label,
                            len(block_bigrams & template_bigrams)
                            / len(template_bigrams),
                        )
                    )
    scanned = scan_licenses(documents(spark, rows), templates, 0.7).collect()
    actual = [
        (r.doc_id, m.block_start, m.label, m.containment)
        for r in scanned
        for m in r.matches
    ]
    assert sorted(actual) == sorted(expected)


def test_detects_commented_and_edited_license_notice(spark):
    notice = max(
        (template.text for template in TEMPLATES if template.label == "mit"), key=len
    )
    text = f"{generate_text(2, 45)}\n" + notice.replace(", ", ",\n# ").replace(
        "person", "party"
    )
    matches = scan_licenses(documents(spark, [(1, text)])).first().matches
    assert {match.label for match in matches} == {"mit"}
    assert all(match.containment < 1 and not match.places for match in matches)


def test_handles_empty_table_and_rejects_single_word_template(spark, tmp_path):
    assert license_report(spark, write_corpus(tmp_path, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT")])
