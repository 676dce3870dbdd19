"""All credentials in this file are fake test data."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from nightledger.llm.credentials import find_credentials
from nightledger.llm.matches import SearchPattern, find_matches
from nightledger.llm.reports import secret_report
from tests.llm.corpora import documents, read_rows, write_corpus

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_TOKEN = "madeUp0" * 6


def find_high_confidence_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": (
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        "access": (m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        "hex": (m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_match_reference_scan(spark, sample_dir, tmp_path):
    fragments = ["Token", "API_KEY", "paſſword", "=", " : ", '"']
    fragments += ["abc", "0f" * 7, "AKIA", "X1" * 5, "😀", "\n"]
    rng = random.Random(1)
    rows = [(-n, "".join(rng.choices(fragments, k=40))) for n in range(10, 300)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "token=abcdef"),
        (None, FAKE_ACCESS_KEY),
        (-3, "f" * 300_000),
    ]
    rows += [(-4, "secret: 123456")] * 2 + [(-4, "x secret: 123456")]
    rows += [(-5, "é token=abcdefg" * 5000)]
    rows += read_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, text in rows:
        spans = find_high_confidence_spans(text or "")
        counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (doc_id, counts["assign"], counts["access"], counts["hex"], digest)
        )
    report = secret_report(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(row[:5] for row in report) == Counter(expected)


def test_low_confidence_matches_require_complementary_match_in_scope(spark):
    cases = {
        "user=ann": set(),
        f"checksum {FAKE_OPAQUE_TOKEN}": set(),
        "user=ann host=db.example.com": set(),
        f"pwd=x1 and {FAKE_OPAQUE_TOKEN}": set(),
        "user=ann\n\npwd=x1": set(),
        "[one]\nuser=ann\n[two]\npwd=x1\n": set(),
        "user=ann" + " " * 201 + "pwd=x1": {"account", "passcode"},
        "user=ann" + " " * 200 + "pwd=x1": {"account", "passcode"},
        "login: ann\npassword: abc": {"account", "assign"},
        FAKE_ACCESS_KEY: {"access"},
        f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN}": {"access", "opaque"},
        "postgres://ann:x1@db.example.com:5432/shop": {"endpoint", "userinfo"},
        "https://api.example.com/v1 token=abcdefgh": {"endpoint", "assign"},
    }
    matches = find_credentials(documents(spark, enumerate(cases))).collect()
    kinds = [
        {row.kind for row in matches if row.document.doc_id == n}
        for n in range(len(cases))
    ]
    assert dict(zip(cases, kinds)) == cases
    opaque = next(row for row in matches if row.kind == "opaque")
    assert (opaque.start, opaque.end, opaque.sure, opaque.linked_to) == (
        21,
        63,
        False,
        [0],
    )


def test_links_matches_at_any_distance_only_within_scope(spark):
    comments = "# a remark\n" * 500
    text = f"[one]\nuser=ann\n{comments}pwd=x1\n{comments}host=db.example.com\n[two]\nuser=bob\n"
    user_pos, secret_pos, host_pos = map(text.index, ("user=ann", "pwd=", "host="))
    matches = find_credentials(documents(spark, [(1, text)])).collect()
    links = {row.start: row.linked_to for row in matches}
    assert links == {
        user_pos: [secret_pos],
        secret_pos: [user_pos, host_pos],
        host_pos: [secret_pos],
    }


def test_auxiliary_matches_require_primary_match_in_document(spark):
    patterns = {
        "pin": SearchPattern("pin=[0-9]+", hint="="),
        "break": SearchPattern(r"\n\n", auxiliary=True),
    }
    rows = [(1, "plain\n\n" * 1000), (2, "a = b\n\nc"), (3, "one\n\npin=12"), (4, None)]
    matches = find_matches(documents(spark, rows), patterns).collect()
    positions = sorted((row.document.doc_id, row.kind, row.start) for row in matches)
    assert positions == [(3, "break", 3), (3, "pin", 5)]


def test_empty_table_has_no_credentials(spark, tmp_path):
    assert secret_report(spark, write_corpus(tmp_path, [])).isEmpty()
