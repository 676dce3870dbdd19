from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import pytest

from nightledger.llm.mixing import mix_sources
from tests.llm.corpora import documents, preserves_conflicting_columns, generate_text

SOURCE_DOC_COUNTS = {"large": 400, "middle": 60, None: 8}
SOURCES = [source for source, size in SOURCE_DOC_COUNTS.items() for _ in range(size)]
ROWS = [(n, generate_text(n, 5 + n % 31), source) for n, source in enumerate(SOURCES)]
ROWS += [(None, "no id", "middle"), *[(900, "twice", "middle")] * 2]
ROWS += [(901, None, "x"), (902, "", "x")]
SOURCE_TOKEN_COUNTS = Counter(
    source for _, text, source in ROWS for _ in (text or "").split()
)


def normalized_entropy(weights: list[float]) -> float:
    return -sum(weight * math.log(weight) for weight in weights) / math.log(
        len(weights)
    )


def test_mix_matches_target_entropy_and_exact_token_quotas(spark):
    docs = documents(spark, ROWS)
    settings = {
        "budget": 6000,
        "target_entropy": 0.8,
        "max_epochs": 9,
        "block_tokens": 100,
    }
    mixed = mix_sources(docs, **settings).collect()
    exponent = mixed[0].exponent
    weights = {row.source: row.weight for row in mixed}
    normalizer = sum(tokens**exponent for tokens in SOURCE_TOKEN_COUNTS.values())
    assert weights == pytest.approx(
        {name: n**exponent / normalizer for name, n in SOURCE_TOKEN_COUNTS.items()}
    )
    assert normalized_entropy(list(weights.values())) == pytest.approx(0.8, abs=1e-5)
    assert preserves_conflicting_columns(mixed)

    for source, weight in weights.items():
        source_rows = sorted(
            (row for row in mixed if row.source == source), key=lambda r: r.token_offset
        )
        end_offsets = list(accumulate(row.n_taken for row in source_rows))
        assert [row.token_offset for row in source_rows] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == round(6000 * weight)
        assert [row.epoch for row in source_rows] == [
            row.token_offset // SOURCE_TOKEN_COUNTS[source] for row in source_rows
        ]
        assert [row.position for row in source_rows] == sorted(
            row.position for row in source_rows
        )

    null_source_rows = sorted(
        (row for row in mixed if row.source is None), key=lambda row: row.token_offset
    )
    epoch0_ids, epoch1_ids = (
        [row.doc_id for row in null_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert epoch0_ids != epoch1_ids and sorted(epoch0_ids) == sorted(
        epoch1_ids
    ) == list(range(460, 468))
    assert Counter(mix_sources(docs.repartition(7), **settings).collect()) == Counter(
        mixed
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    mixed = mix_sources(
        documents(spark, ROWS), target_entropy=1.0, max_epochs=2.5
    ).collect()
    sampled_tokens = sum(row.n_taken for row in mixed if row.source is None)
    assert sampled_tokens == pytest.approx(2.5 * SOURCE_TOKEN_COUNTS[None], abs=1)


def test_single_source_is_sampled_for_one_full_epoch(spark):
    rows = [
        (1, generate_text(1, 100_000), "only"),
        (2, "short", "only"),
        (2, "short", "only"),
    ]
    mixed = (
        mix_sources(documents(spark, rows)).select("doc_id", "text", "source").collect()
    )
    assert sorted(map(tuple, mixed)) == rows


def test_empty_corpus_returns_empty_mix_and_infeasible_budget_raises(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="epochs"):
        mix_sources(documents(spark, [(1, "two words", "a")]), budget=9)
