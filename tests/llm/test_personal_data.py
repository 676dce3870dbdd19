"""Tests for PII detection. All names, addresses and numbers in this file are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from nightledger.llm import label_model
from nightledger.llm.personal_data import (
    find_personal_data,
    label_candidates,
    train_span_models,
)
from nightledger.llm.personal_kinds import LABELER_PRIORS
from nightledger.llm.reports import personal_data_report
from tests.llm.corpora import documents, read_rows, write_corpus


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: 9 <= len(extract_digits(phone)) <= 15,
    ),
}


def reference_pii_report(doc_id: int | None, text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized_spans = ",".join(
        "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
    )
    counts = Counter(kind for kind, _, _ in spans)
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    return doc_id, *(counts[kind] for kind in REFERENCE_PII_RULES), digest


def test_rule_based_spans_match_reference_scan(spark, sample_dir, tmp_path):
    fragments = [
        "a",
        "@",
        "b.c",
        "_",
        ".",
        "1.",
        "0025.",
        "256",
        "+1",
        " ",
        "-",
        "(55)",
        "4242",
        "😀",
    ]
    rng = random.Random(2)
    rows = [(-n, "".join(rng.choices(fragments, k=120))) for n in range(10, 500)]
    rows += [(-1, None), (-2, ""), (None, "a@b.c_d@e.f"), (-3, "x 4242 4242-4242 4242")]
    rows += [(-4, "1.2.3.4.5.6.7.8")] * 2 + read_rows(
        sample_dir, "documents", "doc_id", "text"
    )
    report = personal_data_report(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(row[:6] for row in report) == Counter(
        reference_pii_report(*row) for row in rows
    )
    ids_without_digits_or_at_sign = {
        doc_id for doc_id, text in rows if not re.search("[0-9@]", text or "")
    }
    assert not any(
        row.spans for row in report if row.doc_id in ids_without_digits_or_at_sign
    )


def test_classifier_adds_spans_when_labelers_agree(spark):
    cases = {
        "Contact John Smith today": [("name", "John Smith")],
        "signed by Dr. Zorp Blim.": [("name", "Dr. Zorp Blim")],
        "a walk in Central Park": [],
        "the Zorp Blim effect": [],
        "call (509) 555-0173": [("local_phone", "(509) 555-0173")],
        "call +1 (509) 555-0173": [("phone", "+1 (509) 555-0173")],
        "SSN: 123-45-6789": [("national_id", "123-45-6789")],
        "part 000-45-6789": [],
        "IBAN DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        "code XY12 3704 0044 0532": [],
        "lives at 12 Zorp Street": [("street", "12 Zorp Street")],
        "version 1.2.3.400": [],
        "order 4242424242424241": [],
        "card 4242 4242 4242 4241": [("card", "4242 4242 4242 4241")],
        "a" * 200_000
        + "@ 1"
        + "-1" * 100_000
        + " x@y"
        + ".z" * 50_000: [("email", "x@y" + ".z" * 50_000)],
    }
    spans = find_personal_data(documents(spark, enumerate(cases))).collect()
    for doc_id, (text, expected) in enumerate(cases.items()):
        doc_spans = (row for row in spans if row.document.doc_id == doc_id)
        assert [(row.kind, text[row.start : row.end]) for row in doc_spans] == expected


def test_labeler_reliability_drops_when_other_labelers_disagree(spark):
    texts = [f"card 9000 0000 0000 0001 {'x' * n}" for n in range(200)]
    models = train_span_models(label_candidates(documents(spark, enumerate(texts))))
    assert models["card"].reliabilities["listed"] == 0.5
    assert models["card"].reliabilities["context"] > LABELER_PRIORS["context"]


def test_label_model_recovers_reliabilities_and_beats_majority_vote_on_holdout():
    rng = np.random.default_rng(0)
    labels = rng.choice([-1, 1], 20_000)
    true_reliabilities = np.array([0.97, 0.85, 0.6, 0.6, 0.55])
    agreement = np.where(rng.random((len(labels), 5)) < true_reliabilities, 1, -1)
    votes = labels[:, None] * agreement * (rng.random(agreement.shape) < 0.8)
    train_votes = votes[:15_000]
    test_votes = votes[15_000:]
    sample_weights = np.ones(15_000)
    estimated = label_model.estimate_reliabilities(
        train_votes, sample_weights, np.full(5, 0.7)
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.03)
    soft_labels = label_model.compute_posteriors(train_votes, estimated)
    test_labels = labels[15_000:] > 0
    weights = label_model.fit_logistic(
        train_votes, soft_labels, sample_weights, np.zeros(5)
    )
    model_accuracy, majority_accuracy = (
        np.mean((test_votes @ w > 0) == test_labels) for w in (weights, np.ones(5))
    )
    assert model_accuracy > 0.92 > majority_accuracy


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert personal_data_report(spark, write_corpus(tmp_path, [])).isEmpty()
