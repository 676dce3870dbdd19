from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from nightledger.llm import jaccard_join, partenum
from nightledger.llm.reports import near_duplicate_report
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    perturb_words,
    generate_words,
    read_rows,
    generate_text,
    write_corpus,
)


def shingles(text: str | None, length: int) -> frozenset:
    words = corpora.split_on_whitespace(corpora.lower(text))
    starts = range(max(len(words) - length + 1, bool(words)))
    return frozenset(tuple(words[start : start + length]) for start in starts)


def reference_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> set[tuple]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    candidates = (
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    )
    return {pair for pair in candidates if 100 * pair[2] >= threshold_pct * pair[3]}


def reference_clusters(rows: list[tuple]) -> set[tuple]:
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in rows}
    edges = [pair[:2] for pair in reference_similar_pairs(shingle_sets, 85)]
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return {
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    }


def make_edge_case_rows() -> list[tuple]:
    """Build documents that cover near-duplicate edge cases.

    Includes a cluster with a dense core and less similar variants, a chain of overlapping texts,
    increasing prefixes of one text, and null, blank, mixed-case and very long texts.
    """
    rng = random.Random(5)
    base = generate_words(0, 130)
    chain_words = generate_words(1, 400)
    cluster = [
        perturb_words(base, *rng.sample(range(130), 1 + n % 3), mark=str(n))
        for n in range(90)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 7)]
    prefixes = [generate_words(2, n_words) for n_words in range(1, 75)]
    texts = [
        " ".join(words)
        for words in (base, base, *cluster, *cluster[:5], *chain, *prefixes)
    ]
    texts += [None, None, "", " \n", "One\ttwo", "one  TWO", "É", "é"]
    texts += [generate_text(3, 60_000), generate_text(3, 55_000)]
    return list(zip(rng.sample(range(-len(texts), 0), len(texts)), texts))


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 300), 1024, 1025, 5000] * 3:
        elements = rng.integers(0, 2**64, union_size, dtype=np.uint64)
        n_shared = -(-union_size * percent // 100)
        n_left_only = rng.choice(
            [0, union_size - n_shared, rng.integers(union_size - n_shared + 1)]
        )
        sets = np.sort(elements[: n_left_only + n_shared]), np.sort(
            elements[n_left_only:]
        )
        left_signatures, right_signatures = (
            set(partenum.compute_signatures(s, Fraction(percent, 100))) for s in sets
        )
        assert left_signatures & right_signatures


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    sets = [
        np.sort(rng.integers(0, 2**64, 50 + n % 200, dtype=np.uint64))
        for n in range(2000)
    ]
    signatures = np.concatenate(
        [partenum.compute_signatures(s, Fraction(4, 5)) for s in sets]
    )
    assert len(set(signatures)) == len(signatures)


def test_clusters_and_degrees_match_brute_force(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 4000)
    monkeypatch.setattr(jaccard_join, "CROWD", 12)
    rows = make_edge_case_rows() + read_rows(sample_dir, "documents", "doc_id", "text")
    report = near_duplicate_report(spark, write_corpus(tmp_path, rows)).collect()
    assert sorted(map(tuple, report)) == sorted(reference_clusters(rows))


@pytest.fixture
def compared_pairs(monkeypatch):
    """Lower bucket and block size limits; return a function counting the last join's comparisons."""
    captured_tiles = []
    build_tiles = jaccard_join._tiles
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 4000)
    monkeypatch.setattr(jaccard_join, "CROWD", 12)
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: captured_tiles.append(build_tiles(*args)) or captured_tiles[-1],
    )
    pairs_per_tile = (
        "array_size(left) * coalesce(array_size(right), (array_size(left) - 1) / 2)"
    )
    return (
        lambda: captured_tiles[-1]
        .selectExpr(f"coalesce(sum({pairs_per_tile}), 0)")
        .first()[0]
    )


def test_connected_groups_are_exact_without_all_pairs_comparison_in_sparse_cluster(
    spark, compared_pairs
):
    rng = random.Random(6)
    base = generate_words(4, 170)
    variants = [
        perturb_words(base, *rng.sample(range(170), 3), mark=str(n))
        for n in range(1500)
    ]
    transitive_variant = perturb_words(variants[0], 20, 90, 160)
    cluster = list(
        enumerate(" ".join(words) for words in (*variants, transitive_variant, base))
    )
    expected = [
        (*row[:3], row[3] > 0) for row in reference_clusters(make_edge_case_rows())
    ]
    expected += [(doc_id, 167, 0, True) for doc_id, _ in cluster]

    groups = jaccard_join.find_connected_groups(
        documents(spark, make_edge_case_rows() + cluster), 4, 0.85
    )
    assert sorted(
        (row.document.doc_id, *row[1:]) for row in groups.collect()
    ) == sorted(expected)
    assert compared_pairs() < 50 * len(cluster)


def test_pairs_between_equivalence_classes_match_brute_force(spark):
    rows = make_edge_case_rows()
    shingle_sets = {
        doc_id: shingles(text, 5) for doc_id, text in sorted(rows, reverse=True)
    }
    representatives = {s: doc_id for doc_id, s in shingle_sets.items() if s}
    pairs, classes = jaccard_join.find_similar_pairs(documents(spark, rows))
    expected_pairs = reference_similar_pairs(
        {doc_id: s for s, doc_id in representatives.items()}, 80
    )
    assert sorted(map(tuple, pairs.collect())) == sorted(expected_pairs)
    assert dict(classes.collect()) == {
        doc_id: representatives.get(s, doc_id) for doc_id, s in shingle_sets.items()
    }


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    expected = [
        (1, text_a),
        (3, text_b),
        (3, "other text"),
        (None, text_a),
        (5, None),
        (6, None),
        (7, ""),
    ]
    duplicates = [(2, text_a + " more"), (3, text_b), (4, text_b)]
    deduplicated = jaccard_join.drop_near_duplicates(
        documents(spark, expected + duplicates)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(expected)
    assert corpora.preserves_conflicting_columns(deduplicated)


def test_empty_table_has_no_clusters(spark, tmp_path):
    assert near_duplicate_report(spark, write_corpus(tmp_path, [])).isEmpty()
