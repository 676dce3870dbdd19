from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import array, array_compact, col, length, raise_error, when

from nightledger.llm import quality
from nightledger.llm.reports import quality_report
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    generate_words,
    read_rows,
    generate_text,
    split_on_whitespace,
    write_corpus,
)


def reference_quality_metrics(text: str) -> tuple:
    words = split_on_whitespace(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_repeated_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_and_verdicts_match_labels(spark, sample_dir, tmp_path):
    alphabet = ["a", "B", "😀", "<", " ", " ", "\n", "\r", "\t", "\xa0", "\x0b"]
    rng = random.Random(3)
    rows = [(-n, "".join(rng.choices(alphabet, k=n))) for n in range(10, 300)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "a a a a"),
        (None, "a a a a"),
        (-3, "x y " * 50_000),
    ]
    rows += read_rows(sample_dir, "documents", "doc_id", "text")
    report = quality_report(spark, write_corpus(tmp_path, rows)).collect()
    expected = Counter(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )
    assert Counter(row[:7] for row in report) == expected
    assert not any(row.kept for row in report if row.base_failed)

    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    labeled_rows = [
        row for row in report if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labeled_rows) >= 0.98 * len(
        labeled_rows
    )


def test_each_rule_rejects_only_its_low_quality_example(spark):
    words = generate_words(1, 60)
    # One synthetic low-quality document per rule.
    cases = {
        "few_words": " ".join(words[:49]),
        "repeated_words": " ".join(words[:20] * 3),
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
        "digits_and_punctuation": " ".join(
            f"{word} {n}.000,00" for n, word in enumerate(words)
        ),
        "word_length": " ".join(word * 4 for word in words),
        "repeated_lines": "\n".join(
            line for word in words for line in (word, "read on")
        ),
        "bullet_lines": "\n".join(f"- {word}" for word in words),
        "cut_off_lines": "\n".join(f"{word} {word}s…" for word in words),
    }
    rows = [
        *enumerate(cases.values()),
        (20, None),
        (21, ""),
        *[(None, generate_text(2, 50))] * 2,
    ]
    docs = documents(spark, rows)
    failed_rules = array(
        *(when(rule(col("text")), name) for name, rule in quality.RULES.items())
    )
    verdicts = (
        docs.filter("doc_id < 20").orderBy("doc_id").select(array_compact(failed_rules))
    )
    assert [names for (names,) in verdicts.collect()] == [[name] for name in cases]
    passing_rows = quality.filter_by_quality(docs).collect()
    assert [row.doc_id for row in passing_rows] == [None, None]
    assert corpora.preserves_conflicting_columns(passing_rows)


def test_orders_rules_by_marginal_rejections_per_second():
    runtime_seconds = {"broad": 4.0, "quick": 1.0, "shadowed": 1.5, "idle": 0.1}
    outcome_counts = {
        frozenset({"quick", "shadowed", "broad"}): 20,
        frozenset({"broad"}): 30,
        frozenset(): 50,
    }
    steps = [
        (step.rule, step.rejected_share)
        for step in quality.order_rules(runtime_seconds, outcome_counts)
    ]
    assert steps == [("quick", 0.2), ("broad", 0.3), ("idle", 0), ("shadowed", 0)]


def test_rule_cascade_short_circuits_on_first_failure(spark):
    rules = {
        "fragile": lambda text: when(text == "!", raise_error("reached")).cast(
            "boolean"
        ),
        "short": lambda text: length(text) < 3,
    }
    cascade = quality.first_failed_rule(
        documents(spark, [(1, "a"), (2, "long")]), rules
    )
    assert documents(spark, [(3, "!")]).select(cascade).first()[0] == "short"


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert quality_report(spark, write_corpus(tmp_path, [])).isEmpty()
