"""Detect and remove benchmark contamination in a training corpus.

The hashes of all word n-grams in the benchmark items are broadcast. Each task hashes the n-grams of
its own documents, looks them up, and verifies every hit word by word, so the corpus is never
shuffled. A benchmark too large for one broadcast is split into shards, with one scan per shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
ignores case, punctuation and spacing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, inline, pmod, xxhash64

from nightledger.llm import words
from nightledger.llm.tables import (
    alias_passthrough_columns,
    materialize_low_footprint,
    restore_columns_with_results,
)

WINDOW_WORDS = 13
# A shard's index is about ten times the size of its text.
SHARD_BYTES = 16 << 20

_BYTES_PER_ITEM = 64
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_OVERLAP = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_spans": pa.list_(_SPAN),
        "item_ids": pa.list_(pa.string()),
    }
)


class _WindowIndex(NamedTuple):
    """The n-grams of one benchmark shard, sorted by hash. ``firsts`` and ``lengths`` give each
    n-gram's start offset and length in words. ``text`` holds the fields of the items' ``Words``,
    and ``sieve`` is the hash prefilter."""

    item_ids: list[str | None]
    text: tuple
    hashes: np.ndarray
    sieve: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    distinct_lengths: list[int]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate every row of ``docs`` (text) with its overlap with ``benchmark`` (item_id, text).

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Every word covered by a matching n-gram is a hit. Adds these columns, replacing any of the same
    name: ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word offsets, end exclusive),
    ``item_ids`` (the matched items, as distinct sorted strings) and ``contaminated`` (true if there
    is at least one hit and at least ``percent`` percent of the words are hits).

    Rows are evaluated independently and in full, so duplicate rows and null ids do not affect the
    result. Null texts in either table have no words. An item with a null id produces hits but is
    not listed, and rows sharing an item_id count as one item. Either table may be empty.
    """
    marked = alias_passthrough_columns(docs).withColumns(
        {
            "hit_spans": array().cast(words.SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    broadcast_index = None
    for items in _shard_benchmark(benchmark, shard_bytes):
        if broadcast_index is not None:
            marked = materialize_low_footprint(marked)
            broadcast_index.destroy()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            tuple(_index(items, window_words))
        )
        marked = _scan_shard(marked, broadcast_index)
    marked = marked.withColumn(
        "n_hit", words.count_span_words(col("hit_spans"))
    ).withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
    )
    return restore_columns_with_results(
        marked, docs, "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, cut_spans: bool = False, **options: int
) -> DataFrame:
    """Drop contaminated rows, keeping the columns of ``docs``. With ``cut_spans``, also remove
    matched spans from the remaining rows. See ``mark_contamination`` for options and edge cases.
    """
    aliased = alias_passthrough_columns(docs)
    clean_docs = mark_contamination(aliased, benchmark, **options).filter(
        "NOT contaminated"
    )
    if cut_spans:
        text = words.remove_spans(col("text"), col("hit_spans"), words.ALPHANUMERIC)
        clean_docs = clean_docs.withColumn("text", text)
    return restore_columns_with_results(clean_docs, docs)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[list]:
    """Yield the distinct items in hash-partitioned shards of roughly ``shard_bytes`` or less."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    total_bytes = items.agg(F.sum(F.length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    for shard in range(n_shards):
        shard_items = items.filter(pmod(xxhash64("item_id", "text"), n_shards) == shard)
        yield shard_items.filter("text IS NOT NULL").distinct().collect()


def _index(items: list, window_words: int) -> _WindowIndex:
    item_words = words.split([bytes(item.text) for item in items], words.ALPHANUMERIC)
    word_counts = np.diff(item_words.bounds)
    item_indices, offsets = words.enumerate_groups(
        np.maximum(word_counts - window_words + 1, word_counts > 0)
    )
    starts = item_words.bounds[item_indices] + offsets
    lengths = np.minimum(word_counts, window_words)[item_indices]
    word_hashes = words.word_hashes(item_words)
    hashes = np.zeros(len(starts), np.uint64)
    distinct_lengths = np.unique(lengths).tolist()
    for length in distinct_lengths:
        hashes[lengths == length] = words.rolling_hashes(word_hashes, length)[
            starts[lengths == length]
        ]
    order = np.argsort(hashes)
    return _WindowIndex(
        [item.item_id for item in items],
        tuple(item_words),
        hashes[order],
        words.build_hash_prefilter(hashes),
        starts[order],
        lengths[order],
        distinct_lengths,
    )


def _scan_shard(docs: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    """Merge one shard's hits with those accumulated from previous shards."""

    @arrow_udf(f"n_words long, hit_spans {words.SPANS_TYPE}, item_ids array<string>")
    def merge_overlaps(texts: pa.Array, spans: pa.Array, items: pa.Array) -> pa.Array:
        overlaps = _find_overlaps(texts, _WindowIndex(*broadcast_index.value))
        merged = []
        for (n_words, hits, ids), *previous in zip(
            overlaps, spans.to_pylist(), items.to_pylist()
        ):
            hits += [(span["start"], span["end"]) for span in previous[0]]
            merged.append(
                (
                    n_words,
                    words.merge_spans(hits),
                    sorted({*ids, *previous[1]} - {None}),
                )
            )
        return pa.array(merged, _OVERLAP)

    result = merge_overlaps(col("text").cast("binary"), "hit_spans", "item_ids")
    return docs.select(*docs.drop(*_OVERLAP.names).columns, inline(array(result)))


def _find_overlaps(
    texts: pa.Array, index: _WindowIndex
) -> Iterator[tuple[int, list, set]]:
    """Yield the word count, verified hit spans and matched item ids of each text."""
    item_words = words.Words(*index.text)

    @cache
    def find_item_ids(hash_idx: int, ngram: tuple[bytes, ...]) -> frozenset:
        same_hash = slice(
            hash_idx, np.searchsorted(index.hashes, index.hashes[hash_idx], "right")
        )
        return frozenset(
            index.item_ids[np.searchsorted(item_words.bounds, start, "right") - 1]
            for start, length in zip(index.firsts[same_hash], index.lengths[same_hash])
            if tuple(item_words.spelled(start, length)) == ngram
        )

    for chunk in words.split_in_chunks(texts, words.ALPHANUMERIC):
        spans = defaultdict(list)
        item_id_sets = defaultdict(set)
        word_hashes = words.word_hashes(chunk)
        bounds = chunk.bounds.tolist()
        for length in index.distinct_lengths:
            ngram_hashes = words.rolling_hashes(word_hashes, length)
            starts, hash_indices = words.find_members(
                ngram_hashes, index.hashes, index.sieve
            )
            text_indices = np.searchsorted(chunk.bounds, starts, "right") - 1
            for text_idx, start, hash_idx in zip(
                text_indices.tolist(), starts.tolist(), hash_indices.tolist()
            ):
                matched_ids = find_item_ids(
                    hash_idx, tuple(chunk.spelled(start, length))
                )
                if matched_ids and start + length <= bounds[text_idx + 1]:
                    spans[text_idx].append(
                        (start - bounds[text_idx], start - bounds[text_idx] + length)
                    )
                    item_id_sets[text_idx].add(matched_ids)
        for text_idx, n_words in enumerate(np.diff(chunk.bounds).tolist()):
            yield n_words, spans[text_idx], set().union(*item_id_sets[text_idx])
        find_item_ids.cache_clear()
