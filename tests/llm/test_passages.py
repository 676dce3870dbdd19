from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from nightledger.llm import passages as passage_search
from nightledger.llm.compact_windows import (
    compact_windows,
    find_candidate_pairs,
    find_candidate_shifts,
    find_similar_spans,
    find_candidate_matches,
)
from nightledger.llm.passages import remove_repeated_passages
from nightledger.llm.reports import passage_dedup_report
from nightledger.llm.words import mix64
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    perturb_words,
    generate_words,
    read_rows,
    write_corpus,
)
from tests.tables import settings


def test_compact_windows_cover_each_subsequence_once_with_its_min_hash():
    rng = np.random.default_rng(0)
    cases = [(0, 9), (7, 9), (8, 9), (300, 1), (300, 5), (2000, 2**60)]
    sequences = [
        mix64(rng.integers(1, vocab_size + 1, size, dtype=np.uint64))
        for size, vocab_size in cases
    ]
    (columns,) = compact_windows(sequences, width=8, n_hashes=1)
    actual = [
        (sequence_id, start, min_hash)
        for min_hash, sequence_id, _, first, last in zip(*columns)
        for start in range(first, last + 1)
    ]
    multiplier = mix64(np.ones(1, np.uint64)) | 1
    assert sorted(actual) == [
        (sequence_id, start, (tokens[start : start + 8] * multiplier).min())
        for sequence_id, tokens in enumerate(sequences)
        for start in range(len(tokens) - 7)
    ]
    assert len(columns[0]) < len(actual) / 3


def test_similar_spans_tolerate_single_edits_and_trim_mismatched_ends():
    def find_spans(query, reference) -> list[tuple]:
        return sorted(
            find_similar_spans(np.array(query), np.array(reference), 46, Fraction(4, 5))
        )

    tokens = list(range(100))
    assert find_spans(tokens, tokens) == [(0, 100, True)]
    assert find_spans([-1] * 3 + tokens[3:60] + [-1] * 40, tokens) == [(3, 60, True)]
    assert find_spans(tokens[:30] + [-1] * 5 + tokens[35:70], tokens) == [
        (0, 70, False)
    ]
    assert find_spans(tokens[:30] + [-1] * 6 + tokens[36:70], tokens) == []
    assert find_spans(tokens[:30] + [-1] * 4 + tokens[35:70] + [-1], tokens) == [
        (0, 69, False)
    ]


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_removes_repeated_passages_from_all_but_earliest_document(spark):
    passage = generate_words(100, 55)
    other_passage = generate_words(101, 120)
    long_text = generate_words(102, 60_000)

    def make_padded_row(doc_id: int, body: list[str]) -> tuple:
        return doc_id, " ".join(
            generate_words(doc_id, 20) + body + generate_words(50 + doc_id, 20)
        )

    rows = [
        # These earlier fragments are below the minimum length but claim all the passage's min-hashes.
        make_padded_row(1, passage[:49]),
        make_padded_row(2, passage[6:]),
        make_padded_row(3, passage),
        make_padded_row(4, [word.replace("g", "G") for word in passage]),
        make_padded_row(5, other_passage),
        make_padded_row(6, perturb_words(other_passage, 30, 85)),
        *[make_padded_row(7, other_passage[:40] + other_passage[41:80])] * 2,
        (7, "another text under that id"),
        make_padded_row(8, generate_words(103, 60) * 2),
        (9, " ".join(long_text)),
        (10, " ".join(long_text)),
        make_padded_row(11, long_text[-50:]),
        (None, " ".join(other_passage)),
        (12, None),
        (13, ""),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows)).collect()
    deduped_texts = {n: make_padded_row(n, [""])[1] for n in (4, 6, 7, 11)} | {10: ""}
    expected = [
        (n, deduped_texts[n] if n in deduped_texts and len(text) > 99 else text)
        for n, text in rows
    ]
    assert Counter((row.doc_id, row.text) for row in cleaned) == Counter(expected)
    counts = {
        row.doc_id: (row.n_repeated_words, row.n_removed_words) for row in cleaned
    }
    assert [counts[n] for n in (1, 3, 4, 6, 8)] == [
        (0, 0),
        (55, 0),
        (55, 55),
        (120, 120),
        (0, 0),
    ]
    assert corpora.preserves_conflicting_columns(cleaned)


def get_removed_word_positions(spark, texts: list[list[str]]) -> list[set[int]]:
    rows = remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    spans = {row.doc_id: row.removed_spans for row in rows}
    return [
        {pos for span in spans[n] for pos in range(*span)} for n in range(len(texts))
    ]


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_detects_near_duplicate_despite_earlier_fragments(spark):
    passage = generate_words(100, 55)
    bodies = [passage[:49], passage[6:], passage, perturb_words(passage, 27)]
    texts = [
        generate_words(n, 20) + body + generate_words(50 + n, 20)
        for n, body in enumerate(bodies)
    ]
    assert get_removed_word_positions(spark, texts) == [
        set(),
        set(),
        set(),
        set(range(20, 75)),
    ]


def test_near_duplicate_removal_matches_all_pairs_comparison(spark):
    # Some of the synthetic edits recur, so the best match is rarely the first document.
    rng = random.Random(0)
    passage = generate_words(200, 110)
    bodies = [
        perturb_words(passage, *rng.sample(range(3, 110, 6), 4)) for _ in range(80)
    ]
    texts = [
        generate_words(n, 20) + body + generate_words(300 + n, 20)
        for n, body in enumerate(bodies)
    ]
    shingles = [
        np.array([hash(tuple(text[pos : pos + 5])) for pos in range(146)])
        for text in texts
    ]
    expected = [
        {
            pos
            for reference in shingles[:n]
            for start, end, _ in find_similar_spans(
                query, reference, 46, Fraction(4, 5)
            )
            for pos in range(start, end + 4)
        }
        for n, query in enumerate(shingles)
    ]
    removed = get_removed_word_positions(spark, texts)
    assert sum(map(len, removed)) == sum(map(len, expected)) > 0
    assert removed == expected


def expand_word_runs(*runs: tuple[str, int]) -> list[str]:
    return [word for word, length in runs for _ in range(length)]


def shingles_of(text: list[str]) -> np.ndarray:
    return np.array([hash(tuple(text[pos : pos + 5])) for pos in range(len(text) - 4)])


def find_spans_at_offset(
    query: np.ndarray, reference: np.ndarray, shift: int
) -> list[tuple[int, int]]:
    query_offset = max(-shift, 0)
    spans = find_similar_spans(
        query[query_offset:], reference[query_offset + shift :], 46, Fraction(4, 5)
    )
    return [(query_offset + start, query_offset + end) for start, end, _ in spans]


def test_candidate_shifts_include_every_shift_covering_a_target_token():
    # Use synthetic texts made of repeated-word runs.
    rng, n_expected_shifts = random.Random(1), 0
    for _ in range(60):
        runs = [(rng.choice("abc"), rng.randint(1, 50)) for _ in range(10)]
        query, reference = (
            shingles_of(expand_word_runs(*text_runs))
            for text_runs in (runs[:5], runs[5:])
        )
        target_mask = np.arange(len(query)) // 8 == rng.randrange(len(query) // 8)
        shifts = np.arange(1 - len(query), len(reference))
        expected_shifts = {
            shift
            for shift in shifts.tolist()
            if any(
                target_mask[start:end].any()
                for start, end in find_spans_at_offset(query, reference, shift)
            )
        }
        assert expected_shifts <= set(
            find_candidate_shifts(
                query, reference, shifts, target_mask, 46, Fraction(4, 5)
            )
        )
        n_expected_shifts += len(expected_shifts)
    assert n_expected_shifts > 50


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_removes_repeated_word_runs_without_verifying_every_shift(spark, monkeypatch):
    # Use synthetic repeated-word runs, each shorter than the minimum passage length.
    body_runs = [
        [("la", 46 + n % 4), (f"hum{n % 16}", 30 + n // 16)] for n in range(20)
    ]
    body_runs = [[(f"hum{n}", 45)] for n in range(16)] + body_runs
    body_runs += [
        [("ho", 30), (separator, 1), ("hey", 30)] for separator in ("oh", "ah")
    ]
    texts = [
        generate_words(n, 20) + expand_word_runs(*runs) + generate_words(300 + n, 20)
        for n, runs in enumerate(body_runs)
    ]
    original_verify = passage_search._verified
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(passage_search, "_verified", verify_spy)
    shingles = list(map(shingles_of, texts))
    expected = [
        {
            pos
            for reference in shingles[:n]
            for shift in set(
                np.diff(np.argwhere(query[:, None] == reference)).ravel().tolist()
            )
            for start, end in find_spans_at_offset(query, reference, shift)
            for pos in range(start, end + 4)
        }
        for n, query in enumerate(shingles)
    ]
    assert get_removed_word_positions(spark, texts) == expected
    assert expected[-1] == set(range(20, 81))
    assert sum(candidate_counts) < 10 * len(texts)


def edited_tokens(rng: random.Random) -> np.ndarray:
    """Return synthetic tokens with random substitutions, deletions or insertions that may recur across calls."""
    tokens = list(range(-40, 40))
    for _ in range(rng.randint(0, 4)):
        pos = rng.randrange(0, 70, 7)
        tokens[pos : pos + rng.randint(0, 5)] = [100 + pos] * rng.randint(0, 5)
    return np.array(tokens, np.int32)


def test_candidate_pairs_have_no_false_negatives_and_few_false_positives():
    rng = random.Random(2)
    queries, references = (
        [edited_tokens(rng)[: rng.randint(0, 200)] for _ in range(400)] for _ in "ab"
    )
    matches = {
        n
        for n, pair in enumerate(zip(queries, references))
        if find_spans_at_offset(*pair, 0)
    }
    candidates = set(
        find_candidate_pairs(queries, references, 46, Fraction(4, 5)).tolist()
    )
    assert matches <= candidates
    assert 50 < len(matches) <= len(candidates) < 1.5 * len(matches) < len(queries)


def test_candidate_matches_include_every_match_covering_a_target_token():
    rng = random.Random(3)
    queries, references = ([edited_tokens(rng) for _ in range(40)] for _ in "ab")
    target_masks = [
        np.arange(len(query)) == rng.randrange(len(query)) for query in queries
    ]
    expected_pairs = {
        (n, m)
        for n, query in enumerate(queries)
        for m, reference in enumerate(references)
        for shift in range(-8, 9)
        if any(
            target_masks[n][start:end].any()
            for start, end in find_spans_at_offset(query, reference, shift)
        )
    }
    candidates = find_candidate_matches(
        queries, target_masks, references, 46, Fraction(4, 5)
    )
    assert expected_pairs <= {
        (n, m) for n, reference_ids in candidates for m in reference_ids.tolist()
    }
    assert len(expected_pairs) > 100


def test_retained_words_next_to_frequent_passage_do_not_cause_candidate_explosion(
    spark, monkeypatch
):
    # In the last 40 synthetic texts, a previously seen line precedes the passage.
    passage = generate_words(0, 60)
    lines = [generate_words(n, 5) for n in range(1, 41)]
    all_lines = [word for line in lines for word in line]
    prefixed_copies = [
        [*generate_words(100 + n, 4), f"own{n}", *passage] for n in range(1500)
    ]
    prefixed_copies += [line + passage for line in lines]
    original_verify = passage_search._verified
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(passage_search, "_verified", verify_spy)
    removed = get_removed_word_positions(
        spark, [passage, all_lines, [*all_lines, "again"], *prefixed_copies]
    )
    assert removed == [
        set(),
        set(),
        set(range(200)),
        *[set(range(5, 65))] * len(prefixed_copies),
    ]
    assert sum(candidate_counts) < 10 * len(prefixed_copies)


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_finds_single_match_among_many_candidates_across_blocks_and_batches(
    spark, monkeypatch
):
    # Two large groups of synthetic texts each contain one half of a passage. Only the last texts
    # combine both halves, each with a unique word in between.
    left = generate_words(0, 60)
    right = generate_words(1, 60)
    half_copies = [
        generate_words(100 + n, 3) + half for n in range(600) for half in (left, right)
    ]
    combined = [
        [*left[-n_left:], f"and{n_left}{n}", *right[: 54 - n_left]]
        for n_left in (14, 40)
        for n in "ab"
    ]
    fragments = [part for text in combined[1::2] for part in (text[:49], text[6:])]
    monkeypatch.setattr(passage_search, "_BLOCK_TOKENS", 10_000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        removed = get_removed_word_positions(
            spark, [*half_copies, *fragments, *combined]
        )
    assert removed[: len(half_copies)] == [set()] * 2 + [set(range(3, 63))] * (
        len(half_copies) - 2
    )
    assert removed[len(half_copies) :] == [set()] * 4 + [set(), set(range(55))] * 2


def test_verification_receives_only_shared_region_of_long_text(spark, monkeypatch):
    passage = generate_words(0, 60)
    texts = [
        generate_words(n, 5000) + passage + generate_words(10 + n, 5000) for n in (1, 2)
    ]
    original_verify = passage_search._verified
    payload_sizes = []

    def verify_spy(candidates, tokens, *args):
        payload_sizes.append(tokens.select("tokens").toArrow().nbytes)
        return original_verify(candidates, tokens, *args)

    monkeypatch.setattr(passage_search, "_verified", verify_spy)
    assert get_removed_word_positions(spark, texts) == [set(), set(range(5000, 5060))]
    assert 0 < max(payload_sizes) < 2000


def test_removes_all_exact_duplicates_and_keeps_unique_text_in_sample(
    spark, sample_dir
):
    report = {
        row.doc_id: row for row in passage_dedup_report(spark, sample_dir).collect()
    }
    seen_passages, seen_shingles = set(), set()
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        words = corpora.split_on_whitespace(corpora.lower(text))
        doc_passages, doc_shingles = (
            [hash(tuple(words[pos : pos + n])) for pos in range(len(words) - n + 1)]
            for n in (50, 5)
        )
        spans = report[doc_id].removed_spans
        duplicate_starts = [
            pos for pos, passage in enumerate(doc_passages) if passage in seen_passages
        ]
        assert all(
            any(start <= pos <= end - 50 for start, end in spans)
            for pos in duplicate_starts
        )
        for start, end in spans:
            seen_mask = [
                shingle in seen_shingles for shingle in doc_shingles[start : end - 4]
            ]
            assert end - start >= 50 and sum(seen_mask) >= 0.8 * len(seen_mask)
        seen_passages.update(doc_passages)
        seen_shingles.update(doc_shingles)


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert passage_dedup_report(spark, write_corpus(tmp_path, [])).isEmpty()
