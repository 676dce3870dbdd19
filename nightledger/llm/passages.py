"""Detect and remove exact and near-duplicate passages across documents.

1. Each text is represented as compact windows under several hash functions; a token is a shingle.
2. Each window is joined to the earliest window with the same min-hash. This gives one match per
   window, regardless of how many documents share a passage.
3. An interval join finds the ranges where enough hash functions point to the same position in the
   same earlier document. These candidates are verified against the actual shingles.
4. A min-hash may first occur in a document that contains only part of the passage, masking the true
   match. If all min-hashes of a subsequence occur elsewhere but no exact match has been verified,
   the subsequence's own fingerprint is therefore looked up too. This guarantees that no exact
   duplicate is missed.
5. A near duplicate can be masked in the same way, or by a less similar variant. If enough
   min-hashes occur elsewhere and some words are still uncovered (not marked for removal), the other
   earlier occurrences (postings) are verified too, until the words are covered or the postings are
   exhausted. A third document cannot mask a match; it is missed only if too few min-hashes agree.
6. In a run of one repeated word or phrase, every position would join to every position of every
   other such run. The positions of a run are therefore grouped into a bucket, and two buckets are
   verified only at the shifts where they could cover another word.
7. In a large cluster that shares a passage, every text with uncovered words would be compared with
   all the others. After the first few hundred postings, two texts are therefore compared only if
   they share the shingles needed to reach an uncovered word in either.

Words are whitespace-delimited, with A-Z lower-cased, and "earlier" means a smaller id. Texts are
never truncated. Null texts, texts shorter than a passage and rows with a null id are ignored. Rows
with the same id are not compared with each other, so duplicate rows get the same result. Empty
input is supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    md5,
    sort_array,
    struct,
    when,
)

from nightledger.llm import words
from nightledger.llm.collisions import Keys, find_colliding_keys
from nightledger.llm.compact_windows import (
    compact_windows,
    flag_nearby_repeats,
    find_candidate_pairs,
    max_pair_gap,
    pairs_needed,
    find_candidate_shifts,
    select_prefix_tokens,
    find_similar_spans,
    find_candidate_matches,
)
from nightledger.llm.tables import (
    broadcast_if_small,
    document_key,
    alias_passthrough_columns,
    materialize_low_footprint,
    restore_columns_with_results,
)
from nightledger.operators.joins import lookup_join, union_all
from nightledger.session import delete_materialized

# A range (``stretches``) holds the subsequences of a document that start from ``first`` to ``last``.
# Those on one diagonal are compared with the ones ``shift`` positions later in ``origin_id``.
_DIAGONAL_KEY = ["doc_id", "origin_id", "shift"]
_TEXT_KEY = ["doc_id", "text_hash"]
_TEXT_KEY_EXPRESSIONS = ["bigint(document.doc_id) AS doc_id", "document.text_hash"]
_MAX_POSITION = 1 << 30
# Approximate number of postings per shingle in the first pass, and its multiplier for each later pass.
_INITIAL_POSTINGS_LIMIT = 8
_GROWTH_FACTOR = 32
# Approximate block size, in tokens, for prefiltering large clusters.
_BLOCK_TOKENS = 1 << 20
# Longer runs are split into multiple buckets.
_POSITIONS_PER_BUCKET = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Passage matching settings. A passage has at least ``min_words`` words, and every window of that
    length reaches the Jaccard ``threshold`` with its counterpart, on shingles of ``shingle_words``
    words. A candidate is verified if ``min_votes`` of ``n_hashes`` min-hashes agree."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 6
    min_votes: int = 2

    def __post_init__(self) -> None:
        if not (0 < self.shingle_words <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError(
                "a passage must hold a shingle, and the threshold lie in (0, 1]"
            )

    @property
    def width(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def find_repeated_passages(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find the passages in ``docs`` (doc_id, text) that also occur in an earlier document.

    Returns ``document`` and the earlier ``origin`` (see ``document_key``), ``start`` and ``end``
    (zero-based word offsets, end exclusive), the ``shift`` to the matching words in the origin, and
    whether the passage is ``verbatim``. Passages may overlap. Other columns are ignored.
    """
    doc_id = col("doc_id").cast("long")
    texts = docs.filter(doc_id.isNotNull()).select(
        doc_id, document_key(), col("text").cast("binary")
    )
    duplicates = materialize_low_footprint(_exact_duplicate_ranges(texts))
    duplicate_keys = broadcast_if_small(
        duplicates.select("document"), duplicates.count()
    )
    deduplicated = texts.join(duplicate_keys, "document", "left_anti")

    windows = materialize_low_footprint(_min_hash_windows(deduplicated, likeness))
    duplicate_ranges = duplicates.drop("document").withColumn("shared", lit(False))
    all_ranges = materialize_low_footprint(
        _aggregate_votes(_alignment_votes(windows), likeness).unionByName(
            duplicate_ranges
        )
    )
    delete_materialized(windows)
    passages = _match_earliest_origins(
        texts, all_ranges.filter("NOT shared").drop("shared"), likeness
    )
    shingles = materialize_low_footprint(
        _extract_shingles(deduplicated, all_ranges.filter("shared"), likeness)
    )
    passages = _match_remaining_origins(passages, shingles, texts, likeness)
    delete_materialized(shingles)
    return passages


def remove_repeated_passages(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove each repeated passage from all but its earliest document, keeping all rows and columns
    of ``docs``. Adds or overwrites these columns: ``removed_spans`` (start, end; word offsets in the
    original text), ``n_removed_words``, and ``n_repeated_words``, which also counts passages that
    are retained because this document is their earliest occurrence."""
    intervals = find_repeated_passages(docs, likeness).selectExpr(
        """stack(3, document, true, start, end - 1, document, false, start, end - 1,
        origin, false, start + shift, end + shift - 1) AS (document, is_cut, first, last)"""
    )
    spans = materialize_low_footprint(
        _covered_word_intervals(intervals, ["document", "is_cut"], likeness)
    )
    span = struct(col("first").alias("start"), (col("last") + 1).alias("end"))
    per_document = spans.groupBy("document").agg(
        sort_array(collect_list(when(col("is_cut"), span))).alias("spans"),
        F.sum(expr("if(is_cut, 0, last - first + 1)")).alias("repeated"),
    )
    result = (
        alias_passthrough_columns(docs)
        .select("*", document_key())
        .join(broadcast_if_small(per_document, spans.count()), "document", "left")
        .withColumn("removed_spans", coalesce("spans", array()).cast(words.SPANS_TYPE))
        .withColumns(
            {
                "text": words.remove_spans(
                    col("text"), col("removed_spans"), words.NON_WHITESPACE
                ),
                "n_removed_words": words.count_span_words(col("removed_spans")),
                "n_repeated_words": coalesce("repeated", lit(0)),
            }
        )
    )
    return restore_columns_with_results(
        result, docs, "n_repeated_words", "n_removed_words", "removed_spans"
    )


def _exact_duplicate_ranges(texts: DataFrame) -> DataFrame:
    """Return a full-text range for each exact duplicate of an earlier document. These skip windowing."""
    digests = materialize_low_footprint(
        texts.select("doc_id", "document", md5("text").alias("digest"))
    )
    origins = digests.groupBy("digest").agg(F.min("doc_id").alias("origin_id"))
    return (
        lookup_join(digests, origins, "digest", "inner", expr("origin_id < doc_id"))
        .drop("digest")
        .withColumns({"shift": lit(0), "first": lit(0), "last": lit(_MAX_POSITION)})
    )


def _min_hash_windows(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    shingle_words = likeness.shingle_words
    width = likeness.width
    n_hashes = likeness.n_hashes

    def generate_windows(batch: pa.RecordBatch) -> Iterator[Keys]:
        all_ids = iter(batch["doc_id"].to_pylist())
        for chunk in words.split_in_chunks(batch["text"], words.NON_WHITESPACE):
            sequences = list(words.shingle_sequences(chunk, shingle_words))
            ids = np.array(list(islice(all_ids, len(sequences))))
            for keys, text_idx, *positions in compact_windows(
                sequences, width, n_hashes
            ):
                yield keys, ids[text_idx], *positions

    return find_colliding_keys(
        texts.select("doc_id", "text"), generate_windows, "centre", "first", "last"
    )


def _fingerprint_windows(excerpts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build one window per subsequence of the excerpts, keyed by a hash of all its tokens."""
    width = likeness.width

    def generate_windows(batch: pa.RecordBatch) -> Iterator[Keys]:
        sequences = _decode_tokens(batch["piece"])
        lengths = np.array([len(tokens) for tokens in sequences])
        slice_idx, offsets = words.enumerate_groups(np.maximum(lengths - width + 1, 0))
        hashes = words.rolling_hashes(np.concatenate(sequences).view(np.uint32), width)
        keys = hashes[(np.cumsum(lengths) - lengths)[slice_idx] + offsets]
        yield keys, batch["doc_id"].to_numpy()[slice_idx], batch["first"].to_numpy()[
            slice_idx
        ] + offsets

    token_slices = excerpts.selectExpr(
        "doc_id", "excerpt_first AS first", "tokens AS piece"
    )
    centre = col("centre")
    return find_colliding_keys(token_slices, generate_windows, "centre").withColumns(
        {"first": centre, "last": centre}
    )


def _alignment_votes(windows: DataFrame) -> DataFrame:
    """Emit one vote per window whose key occurs in multiple documents. The vote covers the window's
    range, on the diagonal that aligns its centre with that of the key's earliest window.
    """
    earliest = (
        windows.groupBy("key")
        .agg(
            F.min(struct("doc_id", "centre")).alias("origin"),
            F.max("doc_id").alias("latest_id"),
        )
        .filter("latest_id > origin.doc_id")
    )
    return lookup_join(windows, earliest, "key", "inner").selectExpr(
        "doc_id",
        "origin.doc_id AS origin_id",
        "origin.centre - centre AS shift",
        "first",
        "last",
        "1 AS votes",
    )


def _aggregate_votes(votes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute three kinds of ranges in one sweep: those with enough votes on one diagonal and, with
    a null origin, those with all votes and the ``shared`` ones with enough votes across diagonals.
    """
    stacked_votes = (
        votes.repartition("doc_id")
        .selectExpr(
            "doc_id",
            "stack(2, origin_id, shift, NULL, NULL) AS (origin_id, shift)",
            "first",
            "last",
            "votes",
        )
        .filter("origin_id IS NULL OR origin_id < doc_id")
    )
    shared_flags = expr(
        "explode(if(origin_id IS NULL, array(false, true), array(false)))"
    )
    required_votes = f"if(origin_id IS NULL AND NOT shared, {likeness.n_hashes}, {likeness.min_votes})"
    levels = _compute_coverage_levels(stacked_votes, _DIAGONAL_KEY).withColumn(
        "shared", shared_flags
    )
    return _intervals_with_min_coverage(
        levels, [*_DIAGONAL_KEY, "shared"], required_votes
    )


def _match_earliest_origins(
    texts: DataFrame, stretches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find the passages in ranges that have an origin, and the exact matches in those that do not."""
    aligned = stretches.filter("origin_id IS NOT NULL")
    unaligned = stretches.filter("origin_id IS NULL").withColumn("votes", lit(1))
    excerpts = materialize_low_footprint(
        _extract_excerpts(
            texts, union_all([_union_with_swapped(aligned), unaligned]), likeness
        )
    )
    passages = materialize_low_footprint(_verified(aligned, excerpts, likeness))

    matched_ranges = passages.filter("verbatim").selectExpr(
        "document.doc_id",
        "start AS first",
        f"end - {likeness.min_words} AS last",
        "-1 AS votes",
    )
    unmatched_ranges = _find_overlap_intervals(
        union_all([unaligned, matched_ranges]), ["doc_id"], 1
    )
    unmatched_excerpts = materialize_low_footprint(
        _with_token_slices(unmatched_ranges, excerpts, likeness).selectExpr(
            "doc_id",
            "document",
            "first AS excerpt_first",
            "last AS excerpt_last",
            "piece AS tokens",
        )
    )
    delete_materialized(excerpts)
    fingerprint_votes = _alignment_votes(
        materialize_low_footprint(_fingerprint_windows(unmatched_excerpts, likeness))
    )
    masked_ranges = materialize_low_footprint(
        _find_overlap_intervals(
            fingerprint_votes.filter("origin_id < doc_id"), _DIAGONAL_KEY, 1
        )
    )
    passages = passages.unionByName(
        materialize_low_footprint(
            _verified(masked_ranges, unmatched_excerpts, likeness)
        )
    )
    delete_materialized(unmatched_excerpts)
    return passages


def _extract_shingles(
    texts: DataFrame, stretches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Extract the shingles (key, doc_id, text_hash, place) covered by the ranges, as 64-bit hashes.
    ``echo`` flags a shingle that also occurs shortly before in the same text."""
    max_gap = max_pair_gap(likeness.width, likeness.ratio)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, _, sequences in _iter_span_shingles(batch, likeness):
                span_idx, offsets = words.enumerate_groups(
                    np.array([len(keys) for keys in sequences])
                )
                keys, positions = (
                    np.concatenate(sequences).view(np.int64),
                    start[span_idx] + offsets,
                )
                text_key_columns = (
                    batch[name].to_numpy()[row[span_idx]] for name in _TEXT_KEY
                )
                is_repeat = flag_nearby_repeats(
                    keys, row[span_idx] << 32 | positions, max_gap
                )
                columns = [
                    keys,
                    *text_key_columns,
                    positions.astype(np.int32),
                    is_repeat,
                ]
                yield pa.record_batch(columns, ["key", *_TEXT_KEY, "place", "echo"])

    return (
        _with_spans(texts, stretches, likeness)
        .select("doc_id", "document.text_hash", "text", "spans.start", "spans.end")
        .mapInArrow(
            extract_batches,
            "key long, doc_id long, text_hash long, place int, echo boolean",
        )
    )


def _match_remaining_origins(
    passages: DataFrame,
    shingles: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Extend ``passages`` with matches whose origin is not the earliest document with their min-hashes.

    A shingle's postings are ranked with the earliest first and the rest by a hash of their id.
    Each pass checks more of them, but only for words that are still uncovered, so most documents in
    a near-duplicate cluster are compared with only a few others. From the third pass on, postings
    are prefiltered to those that could share an uncovered word. The last pass includes all the rest.
    """
    removals = covered = materialize_low_footprint(
        _removal_intervals(_to_word_intervals(passages), likeness)
    )
    probes = materialize_low_footprint(_build_probes(shingles, removals, likeness))
    if probes.isEmpty():
        return passages
    probe_keys = materialize_low_footprint(
        probes.select("key", "earliest_id", "turns", "recurs").distinct()
    )
    hash_fraction = f"pmod(xxhash64(doc_id), {1 << 30}) / {1 << 30}"
    rank_expr = f"if(doc_id = earliest_id, 0, floor({hash_fraction} * turns)) AS turn"
    postings = shingles.join(broadcast_if_small(probe_keys, probe_keys.count()), "key")
    range_exprs = _posting_range(likeness)
    postings = materialize_low_footprint(
        postings.selectExpr(
            "key", *_TEXT_KEY, "place", "recurs", rank_expr, *range_exprs
        )
    )
    excerpts = materialize_low_footprint(_extract_excerpts(texts, postings, likeness))
    postings = materialize_low_footprint(
        _bucket_recurring_shingles(
            postings, excerpts, likeness, turn=F.min, first=F.min, last=F.max
        )
    )
    probes = _bucket_recurring_shingles(
        probes, excerpts, likeness, turns=F.min, low=F.min, high=F.max
    )

    prev_limit, limit = 0, _INITIAL_POSTINGS_LIMIT
    while not (
        probes := materialize_low_footprint(
            _filter_uncovered_probes(probes, removals, likeness)
        )
    ).isEmpty():
        current_postings = postings.filter(col("turn").between(prev_limit, limit - 1))
        if prev_limit <= _INITIAL_POSTINGS_LIMIT:
            pairs = _find_alignments(probes, current_postings, ["key"], likeness)
        else:
            candidate_postings = materialize_low_footprint(
                _find_candidate_postings(
                    probes, current_postings, excerpts, removals, likeness
                )
            )
            probes_with_origin = probes.join(
                broadcast_if_small(candidate_postings, candidate_postings.count()),
                ["key", "doc_id"],
            )
            pairs = _find_alignments(
                probes_with_origin, current_postings, ["key", "origin_id"], likeness
            )
        pairs = pairs.selectExpr(*_DIAGONAL_KEY, *_probe_range(likeness), "1 AS votes")
        candidates = materialize_low_footprint(
            _find_overlap_intervals(pairs.repartition(*_DIAGONAL_KEY), _DIAGONAL_KEY, 1)
        )
        candidate_ids = candidates.select(
            explode(array("doc_id", "origin_id")).alias("doc_id")
        )
        candidate_ids = broadcast_if_small(candidate_ids, 2 * candidates.count())
        new_passages = materialize_low_footprint(
            _verified(
                candidates, excerpts.join(candidate_ids, "doc_id", "semi"), likeness
            )
        )
        passages = passages.unionByName(new_passages)
        covered = covered.unionByName(_to_word_intervals(new_passages))
        probes = probes.filter(col("turns") > limit)
        removals = _removal_intervals(covered, likeness)
        prev_limit, limit = limit, limit * _GROWTH_FACTOR
    return passages


def _probe_range(likeness: SimilarityConfig) -> tuple[str, str]:
    return f"greatest(low - {likeness.width}, 0) AS first", "high + 1 AS last"


def _posting_range(likeness: SimilarityConfig) -> tuple[str, str]:
    """Return SQL bounds around a position that contain any probe range or bucket token slice."""
    width = likeness.width
    bucket_margin = (
        f"if(recurs, {_POSITIONS_PER_BUCKET + max_pair_gap(width, likeness.ratio)}, 0)"
    )
    return (
        f"greatest(place - {2 * width} - {bucket_margin}, 0) AS first",
        f"place + {width} + {bucket_margin} AS last",
    )


def _find_candidate_postings(
    probes: DataFrame,
    postings: DataFrame,
    excerpts: DataFrame,
    removals: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Find the pairs of probe and earlier posting (key, doc_id, origin_id) that could share a
    passage containing an uncovered word on either side.

    Both sides are hash-partitioned into blocks. For each pair of blocks, every text is checked once
    against all tokens of the other block and looks up its matches there, avoiding a cross join.
    """
    width, threshold = likeness.width, likeness.ratio

    def prefilter_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches))
        keys = rows["key"].to_numpy()
        ids = rows["doc_id"].to_numpy()
        token_slices = _decode_tokens(rows["piece"])
        slices_with_bounds = zip(
            token_slices, rows["cut_first"].to_pylist(), rows["cut_last"].to_pylist()
        )
        uncovered_masks = [
            _uncovered_token_mask(len(tokens), zip(*bounds), likeness)
            for tokens, *bounds in slices_with_bounds
        ]
        is_probe = rows["is_probe"].to_numpy(zero_copy_only=False)
        probe_rows = np.flatnonzero(is_probe)
        posting_rows = np.flatnonzero(~is_probe)
        for query_rows, target_rows in (
            (probe_rows, posting_rows),
            (posting_rows, probe_rows),
        ):
            queries = [token_slices[i] for i in query_rows]
            masks = [uncovered_masks[i] for i in query_rows]
            targets = [token_slices[i] for i in target_rows]
            for query_idx, matches in find_candidate_matches(
                queries, masks, targets, width, threshold
            ):
                pair = (
                    np.full(len(matches), query_rows[query_idx]),
                    target_rows[matches],
                )
                probe_idx, posting_idx = (
                    pair if query_rows is probe_rows else reversed(pair)
                )
                if (is_earlier := ids[posting_idx] < ids[probe_idx]).any():
                    columns = [keys[probe_idx], ids[probe_idx], ids[posting_idx]]
                    yield pa.record_batch(
                        columns, ["key", "doc_id", "origin_id"]
                    ).filter(is_earlier)

    sides = probes.selectExpr(
        "key", *_TEXT_KEY, *_probe_range(likeness), "true AS is_probe"
    )
    sides = sides.union(postings.select("key", *_TEXT_KEY, "first", "last", lit(False)))
    block_count_exprs = (
        expr(
            f"ceil(sum(if({predicate}, last - first + {width}, 0)) / {_BLOCK_TOKENS}) AS {name}"
        )
        for predicate, name in (("is_probe", "n_own"), ("NOT is_probe", "n_other"))
    )
    block_counts = (
        sides.groupBy("key").agg(*block_count_exprs).filter("n_own > 0 AND n_other > 0")
    )
    sides = lookup_join(
        sides, broadcast_if_small(block_counts, probes.count()), "key", "inner"
    )
    return (
        _with_token_slices(
            _with_cuts(sides, removals, "first", "last", likeness), excerpts, likeness
        )
        .filter("document.text_hash = text_hash")
        .selectExpr(
            "*",
            "pmod(xxhash64(doc_id, first), if(is_probe, n_own, n_other)) AS block",
            "explode(sequence(0, if(is_probe, n_other, n_own) - 1)) AS met",
        )
        .withColumn(
            "tile", expr("if(is_probe, block * n_other + met, met * n_other + block)")
        )
        .select(
            "key",
            "tile",
            "doc_id",
            "is_probe",
            "piece",
            *_relative_removal_bounds("first"),
        )
        .groupBy("key", "tile")
        .applyInArrow(prefilter_tile, "key long, doc_id long, origin_id long")
        .distinct()
    )


def _bucket_recurring_shingles(
    shingles: DataFrame,
    excerpts: DataFrame,
    likeness: SimilarityConfig,
    **merged: Callable[[str], Column],
) -> DataFrame:
    """Collapse nearby positions of each shingle that ``recurs`` into one row; other shingles pass
    through. The keyword arguments map the columns a bucket keeps to their aggregate functions.

    A bucket has a token slice (``piece``) starting at ``offset``, and its positions (``places``) in
    that slice. The shingle occurs there from ``run_first`` to ``run_last``, ``beside`` lists the other
    nearby tokens, and ``fills`` is true if it occurs often enough to make two windows match by itself.
    """
    width = likeness.width
    max_gap = max_pair_gap(likeness.width, likeness.ratio)
    min_pairs = pairs_needed(width, likeness.ratio)
    margin = width - 1 + max_gap + (width - min_pairs)

    @arrow_udf("array<int>")
    def to_token_arrays(token_slices: pa.Array) -> pa.Array:
        return pa.array(_decode_tokens(token_slices), pa.list_(pa.int32()))

    group_cols = ["key", *_TEXT_KEY, "recurs"]
    buckets = (
        shingles.filter("recurs")
        .groupBy(*group_cols, expr(f"place DIV {_POSITIONS_PER_BUCKET}"))
        .agg(
            collect_set("place").alias("places"),
            *(agg_func(name).alias(name) for name, agg_func in merged.items()),
        )
        .join(excerpts.select("*", "document.text_hash"), _TEXT_KEY)
        .filter("places[0] BETWEEN excerpt_first AND excerpt_last")
        .withColumn("offset", expr(f"greatest(array_min(places) - {margin}, 0)"))
        .withColumn(
            "piece",
            to_token_arrays(
                _slice_excerpt("offset", f"array_max(places) + {margin + 1} - offset")
            ),
        )
        .selectExpr(
            *group_cols,
            *merged,
            "offset",
            "piece",
            "piece[places[0] - offset] AS token",
            "int(array_position(piece, token)) - 1 AS head",
            "size(piece) - int(array_position(reverse(piece), token)) AS tail",
            f"greatest(head - {max_gap}, 0) AS near",
            "places",
        )
        .selectExpr(
            *group_cols,
            *merged,
            "offset",
            "piece",
            "transform(places, place -> place - offset) AS places",
            "offset + head AS run_first",
            "offset + tail AS run_last",
            f"""array_except(slice(piece, near + 1, tail + {max_gap + 1} - near), array(token))
            AS beside""",
            f"size(piece) - size(array_remove(piece, token)) >= {min_pairs} AS fills",
        )
    )
    return union_all([shingles.filter("NOT recurs"), buckets])


def _find_alignments(
    probes: DataFrame,
    postings: DataFrame,
    join_keys: list[str],
    likeness: SimilarityConfig,
) -> DataFrame:
    """Find the diagonals that align probes with earlier postings, with each probe's ``low`` and ``high``.

    Two buckets with no nearby token in common can match only on their own shingle. They are joined
    only if that shingle alone forms a passage that is not yet marked for removal.
    """
    width, threshold = likeness.width, likeness.ratio

    @arrow_udf("array<int>")
    def select_shifts(*columns: pa.Array) -> pa.Array:
        results = []
        for row in zip(*columns):
            tokens, origin_tokens, positions, origin_positions, *removal_bounds = (
                cell.values.to_numpy() for cell in row
            )
            uncovered_mask = _uncovered_token_mask(
                len(tokens), zip(*removal_bounds), likeness
            )
            shifts = origin_positions[:, None] - positions
            results.append(
                find_candidate_shifts(
                    tokens, origin_tokens, shifts, uncovered_mask, width, threshold
                )
            )
        return pa.array(results, pa.list_(pa.int32()))

    posting_cols = ("place", "offset", "piece", "places", "beside", "fills")
    origins = postings.selectExpr(
        "key",
        "recurs",
        "doc_id AS origin_id",
        *(f"{name} AS origin_{name}" for name in posting_cols),
    )

    def join_origins(predicate: str, join_condition: str) -> DataFrame:
        filtered_probes = probes.filter(predicate).withColumn(
            "suffices",
            expr(f"fills AND run_last - run_first + 1 >= {width}")
            & ~_is_range_removed("run_first", "run_last", likeness),
        )
        return lookup_join(
            filtered_probes,
            origins.filter(predicate).drop("recurs"),
            join_keys,
            "inner",
            expr(join_condition),
        )

    single_pairs = join_origins("NOT recurs", "origin_id < doc_id")
    can_match = "(suffices AND origin_fills) OR arrays_overlap(beside, origin_beside)"
    bucket_pairs = join_origins("recurs", f"origin_id < doc_id AND ({can_match})")
    shifts = select_shifts(
        "piece",
        "origin_piece",
        "places",
        "origin_places",
        *_relative_removal_bounds("offset"),
    )
    common_cols = ("doc_id", "origin_id", "low", "high")
    return single_pairs.selectExpr(
        *common_cols, "origin_place - place AS shift"
    ).unionByName(
        bucket_pairs.withColumn("within", explode(shifts)).selectExpr(
            *common_cols, "origin_offset - offset + within AS shift"
        )
    )


def _build_probes(
    shingles: DataFrame, removals: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Select each document's probes with ``select_prefix_tokens``, along with the positions ``low``
    to ``high`` that a match could cover. Probes whose positions are all covered are dropped. A
    subsequence with too many shingles absent from earlier documents has no probes, so a common line
    or the edge of a common passage triggers no comparisons.

    A shingle ``recurs`` if it is flagged ``echo`` in any text. ``turns`` counts its other occurrences.
    """
    width, threshold = likeness.width, likeness.ratio

    def select_probes(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, hashes, positions, counts = (
            batch[n].to_numpy() for n in (*_TEXT_KEY, "place", "holders")
        )
        order = np.lexsort((hashes, ids))
        ids, hashes = ids[order], hashes[order]
        boundaries = (
            np.flatnonzero((ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])) + 1
        )
        parts = []
        for rows in np.split(order, boundaries):
            selected, low, high = select_prefix_tokens(
                positions[rows], counts[rows], width, threshold
            )
            parts.append((rows[selected], low, high))
        rows, low, high = (
            pa.array(np.concatenate(part), pa.int32()) for part in zip(*parts)
        )
        return batch.take(rows).append_column("low", low).append_column("high", high)

    repeated = materialize_low_footprint(
        shingles.groupBy("key")
        .agg(
            F.min("doc_id").alias("earliest_id"),
            count("*").alias("holders"),
            count_if(~col("echo")).alias("turns"),
        )
        .filter("turns > 1")
    )
    # This far inside a removal interval, no window of a shingle overlaps one with an uncovered word.
    margin = 2 * likeness.min_words
    is_interior = expr(
        f"place BETWEEN if(first = 0, 0, first + {margin}) AND last - {margin}"
    )
    is_covered = expr(f"first <= low AND high + {likeness.shingle_words - 1} <= last")
    removals = broadcast_if_small(removals, removals.count())
    seen_shingles = (
        shingles.drop("echo").join(repeated, "key").filter("earliest_id < doc_id")
    )
    eligible_shingles = lookup_join(
        seen_shingles, removals, _TEXT_KEY, "left_anti", is_interior
    )
    probes = _map_document_batches(
        eligible_shingles, select_probes, "low int, high int"
    )
    return lookup_join(probes, removals, _TEXT_KEY, "left_anti", is_covered).withColumn(
        "recurs", expr("turns < holders")
    )


def _map_document_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], added: str
) -> DataFrame:
    """Apply ``func``, which appends the ``added`` columns, to batches that never split a document."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            if last_doc_start := int(np.searchsorted(ids, ids[-1])):
                yield func(pa.concat_batches([*buffered, batch[:last_doc_start]]))
                buffered = []
            buffered.append(batch[last_doc_start:])
        if buffered:
            yield func(pa.concat_batches(buffered))

    sorted_df = df.repartition("doc_id").sortWithinPartitions("doc_id")
    return sorted_df.mapInArrow(map_partition, _extend_schema(df, added))


def _extend_schema(df: DataFrame, added: str) -> str:
    return ", ".join([*map(" ".join, df.dtypes), added])


def _to_word_intervals(passages: DataFrame) -> DataFrame:
    return passages.selectExpr(
        *_TEXT_KEY_EXPRESSIONS, "start AS first", "end - 1 AS last"
    )


def _removal_intervals(spans: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    return _covered_word_intervals(spans.repartition(*_TEXT_KEY), _TEXT_KEY, likeness)


def _covered_word_intervals(
    spans: DataFrame, group_cols: list[str], likeness: SimilarityConfig
) -> DataFrame:
    """Return the disjoint word intervals (first, last) covered by the passages in each group."""
    merged_intervals = _merge_nearby_intervals(spans, group_cols, likeness.min_words)
    return _find_overlap_intervals(
        merged_intervals.withColumn("votes", lit(1)), group_cols, 1
    )


def _merge_nearby_intervals(
    intervals: DataFrame, group_cols: list[str], min_length: int
) -> DataFrame:
    """Merge intervals that start so close together that they must overlap, preserving coverage.
    This bounds the number of intervals per text, regardless of how often it is quoted.
    """
    return (
        intervals.groupBy(*group_cols, expr(f"first DIV {min_length} AS section"))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("section")
    )


def _filter_uncovered_probes(
    probes: DataFrame, removals: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep the probes that have an uncovered word, listing nearby removal intervals in ``cuts``."""
    probes_with_removals = _with_cuts(
        probes.drop("cuts"), removals, "low", "high", likeness
    )
    return probes_with_removals.filter(~_is_range_removed("low", "high", likeness))


def _with_cuts(
    df: DataFrame, removals: DataFrame, low: str, high: str, likeness: SimilarityConfig
) -> DataFrame:
    per_text = removals.groupBy(*_TEXT_KEY).agg(
        collect_list(struct("first", "last")).alias("cuts")
    )
    margin = 2 * likeness.min_words
    nearby_expr = f"filter(cuts, cut -> cut.last >= {low} - {margin} AND cut.first <= {high} + {margin})"
    return lookup_join(df, per_text, _TEXT_KEY).withColumn(
        "cuts", coalesce(expr(nearby_expr), array())
    )


def _relative_removal_bounds(place: str) -> list[Column]:
    """Return the first and last word offsets of the intervals in ``cuts``, relative to ``place``."""
    bounds = ("first", "last")
    return [
        expr(f"transform(cuts, cut -> cut.{bound} - {place}) AS cut_{bound}")
        for bound in bounds
    ]


def _uncovered_token_mask(
    length: int, removals: Iterable[tuple[int, int]], likeness: SimilarityConfig
) -> np.ndarray:
    """Return a mask of the tokens in a slice that have a word outside the removal intervals."""
    mask = np.ones(length, bool)
    overlap = likeness.shingle_words - 1
    for first, last in removals:
        mask[max(first, 0) : max(last + 1 - overlap, 0)] = False
    return mask


def _is_range_removed(first: str, last: str, likeness: SimilarityConfig) -> Column:
    """Check whether one interval in ``cuts`` covers all words of shingles ``first`` to ``last``."""
    last_word = f"{last} + {likeness.shingle_words - 1}"
    return expr(
        f"exists(cuts, cut -> cut.first <= {first} AND {last_word} <= cut.last)"
    )


def _find_overlap_intervals(
    intervals: DataFrame, group_cols: list[str], min_votes: int
) -> DataFrame:
    """Find each group's maximal intervals (first, last) with at least ``min_votes`` votes throughout.

    Uses a sweep line over the endpoints. These are pre-aggregated by position, so a group has no more
    rows than its document has words, regardless of the number of intervals.
    """
    return _intervals_with_min_coverage(
        _compute_coverage_levels(intervals, group_cols), group_cols, min_votes
    )


def _compute_coverage_levels(intervals: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the positions (first) where a group's votes ``change``, with the running total as ``level``."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals.selectExpr(
            *group_cols, "stack(2, first, votes, last + 1, -votes) AS (first, change)"
        )
        .groupBy(*group_cols, "first")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .withColumn("level", F.sum("change").over(running_window))
    )


def _intervals_with_min_coverage(
    levels: DataFrame, group_cols: list[str], min_votes: int | str
) -> DataFrame:
    return (
        levels.filter(f"(level >= {min_votes}) != (level - change >= {min_votes})")
        .withColumn(
            "last",
            lead("first").over(Window.partitionBy(*group_cols).orderBy("first")) - 1,
        )
        .filter(f"level >= {min_votes}")
        .select(*group_cols, "first", "last")
    )


def _clip_to_origins(stretches: DataFrame) -> DataFrame:
    """Clip the ranges to exclude subsequences whose counterpart would start before the origin text."""
    clipped = stretches.withColumn("first", greatest("first", -col("shift")))
    return clipped.filter("first <= last")


def _swap_sides(stretches: DataFrame) -> DataFrame:
    """Swap document and origin, translating each range to the other side's positions."""
    shift = col("shift")
    return stretches.withColumns(
        {
            "doc_id": col("origin_id"),
            "origin_id": col("doc_id"),
            "first": col("first") + shift,
            "last": col("last") + shift,
            "shift": -shift,
        }
    )


def _union_with_swapped(stretches: DataFrame) -> DataFrame:
    clipped = _clip_to_origins(stretches)
    return clipped.unionByName(_swap_sides(clipped))


def _with_spans(
    texts: DataFrame, stretches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the texts referenced by the ranges, with the covered token ``spans`` (start, end)."""
    span = struct(
        col("first").alias("start"), (col("last") + likeness.width).alias("end")
    )
    merged_ranges = _merge_nearby_intervals(stretches, ["doc_id"], likeness.width)
    spans_by_doc = materialize_low_footprint(
        merged_ranges.groupBy("doc_id").agg(collect_list(span).alias("spans"))
    )
    n_spans = spans_by_doc.select(explode("spans")).count()
    return texts.join(broadcast_if_small(spans_by_doc, n_spans), "doc_id")


def _iter_span_shingles(
    batch: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[tuple]:
    """Yield columns (row, start, end, shingles) for the merged spans, one chunk of texts at a time.
    Words outside the spans are not hashed."""
    shingle_words = likeness.shingle_words
    spans_by_row = enumerate(
        map(zip, batch["start"].to_pylist(), batch["end"].to_pylist())
    )
    for chunk in words.split_in_chunks(batch["text"], words.NON_WHITESPACE):
        chunk_spans = islice(spans_by_row, len(chunk.bounds) - 1)
        merged = [
            (row, *span)
            for row, spans in chunk_spans
            for span in words.merge_spans(list(spans))
        ]
        row, start, end = np.array(merged).T
        first = chunk.bounds[row - row[0]] + start
        text_end = chunk.bounds[row - row[0] + 1]
        counts = np.clip(text_end - first, 0, end - start + shingle_words - 1)
        span, offsets = words.enumerate_groups(counts)
        word_idx = first[span] + offsets
        bounds = np.cumsum([0, *counts])
        span_words = words.Words(
            chunk.data, chunk.starts[word_idx], chunk.ends[word_idx], bounds
        )
        yield row, start, end, list(words.shingle_sequences(span_words, shingle_words))


def _extract_excerpts(
    texts: DataFrame, stretches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Extract the ``tokens`` covered by the ranges as non-overlapping excerpts, four bytes per token.
    Each range lies between the ``excerpt_first`` and ``excerpt_last`` of a single excerpt.
    """
    passthrough_cols = ["doc_id", "document"]
    added = "excerpt_first int, excerpt_last int, tokens binary"

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, end, sequences in _iter_span_shingles(batch, likeness):
                excerpt = {
                    "excerpt_first": start.astype(np.int32),
                    "excerpt_last": (end - likeness.width).astype(np.int32),
                    "tokens": [keys.astype(np.int32).tobytes() for keys in sequences],
                }
                yield pa.record_batch(
                    {name: batch[name].take(row) for name in passthrough_cols} | excerpt
                )

    return (
        _with_spans(texts, stretches, likeness)
        .select(*passthrough_cols, "text", "spans.start", "spans.end")
        .mapInArrow(
            extract_batches, _extend_schema(texts.select(*passthrough_cols), added)
        )
    )


def _slice_excerpt(start: str, length: str) -> Column:
    """Return up to ``length`` tokens of an excerpt, from position ``start`` in the source text."""
    capped_length = f"least({length}, int(length(tokens) DIV 4))"
    return expr(
        f"substring(tokens, 4 * ({start} - excerpt_first) + 1, 4 * {capped_length})"
    )


def _decode_tokens(token_slices: pa.Array) -> list[np.ndarray]:
    return [
        np.frombuffer(encoded, np.int32)
        for encoded in token_slices.to_numpy(zero_copy_only=False)
    ]


def _with_token_slices(
    stretches: DataFrame, excerpts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add the ``document`` key and token slice (``piece``) to each range."""
    contains_range = expr("excerpt_first <= first AND last <= excerpt_last")
    token_slice = _slice_excerpt("first", f"last - first + {likeness.width}")
    joined = lookup_join(stretches, excerpts, "doc_id", "inner", contains_range)
    return joined.select(*stretches.columns, "document", token_slice.alias("piece"))


def _verified(
    stretches: DataFrame, excerpts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the verified passages within the ranges. Each side is sliced to its range right after
    the join, to avoid reshuffling a long excerpt for every document that quotes it."""
    width, threshold = likeness.width, likeness.ratio
    passthrough_cols = ["document", "origin", "first", "shift"]

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            {"low": pa.int32(), "high": pa.int32(), "verbatim": pa.bool_()}
        )
        for batch in batches:
            tokens, origin_tokens = _decode_tokens(batch["piece"]), _decode_tokens(
                batch["counterpart"]
            )
            candidate_rows = find_candidate_pairs(
                tokens, origin_tokens, width, threshold
            )
            matches = [
                find_similar_spans(tokens[i], origin_tokens[i], width, threshold)
                for i in candidate_rows
            ]
            spans = pa.array(matches, pa.list_(span_type))
            yield batch.select(passthrough_cols).take(candidate_rows).append_column(
                "spans", spans
            )

    origin_slices = _with_token_slices(
        _swap_sides(_clip_to_origins(stretches)), excerpts, likeness
    )
    origin_slices = origin_slices.withColumnsRenamed(
        {"document": "origin", "piece": "counterpart"}
    )
    pairs = _with_token_slices(_swap_sides(origin_slices), excerpts, likeness)
    added = "spans array<struct<low: int, high: int, verbatim: boolean>>"
    return (
        pairs.select(*passthrough_cols, "piece", "counterpart")
        .mapInArrow(
            verify_batches, _extend_schema(pairs.select(*passthrough_cols), added)
        )
        .select("*", inline("spans"))
        .selectExpr(
            "document",
            "origin",
            "first + low AS start",
            f"first + high + {likeness.shingle_words - 1} AS end",
            "shift",
            "verbatim",
        )
    )
