"""Executor-side compact windows (Peng, Wang and Deng, 2023) and passage verification.

For a given hash function, the Cartesian tree of a text has the token with the minimum hash at its
root, and the trees of the tokens to its left and right as subtrees. All subsequences that contain a
node's token and stay within its subtree have that token as their min-hash, so one *compact window*
per node represents them all. Only subtrees at least one passage wide are needed, and a text of
n tokens has about 2n / width of those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache

import numpy as np

from nightledger.llm.words import enumerate_groups, merge_spans, mix64

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Break ties between equal tokens by multiplying their position by this odd constant. This keeps
# trees shallow even for one word repeated a million times, and is invertible modulo 2**32.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, 1 << 32)
_WINDOW_BATCH_SIZE = 4096


def compact_windows(
    sequences: Sequence[np.ndarray], width: int, n_hashes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield compact windows as columns (min-hash, text index, centre, first, last). Each
    ``width``-token subsequence of that text starting in [first, last] has its min-hash at centre.
    """
    lengths = np.array([len(sequence) for sequence in sequences])
    tokens = np.concatenate(sequences)
    offsets = np.cumsum(lengths) - lengths
    tie_breaks = (
        enumerate_groups(lengths)[1].view(np.uint64) * _PERMUTATION_MULTIPLIER
    ) & _LOW_32_BITS_MASK
    for seed in mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)):
        hashes = tokens * (seed | 1)
        levels = list(
            _iter_tree_levels(
                (hashes & ~_LOW_32_BITS_MASK) | tie_breaks, offsets, lengths, width
            )
        )
        if levels:
            text_idx, start, centre, end = (
                np.concatenate(column) for column in zip(*levels)
            )
            first = np.maximum(start, centre - width + 1)
            last = np.minimum(centre, end - width)
            yield hashes[offsets[text_idx] + centre], text_idx, centre, first, last


def _iter_tree_levels(
    priorities: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Traverse all texts' Cartesian trees level by level, yielding (text index, start, centre, end)
    for the nodes that span at least ``width`` tokens."""
    priorities = np.append(priorities, np.uint64(0))
    text_idx = np.arange(len(lengths))
    start = np.zeros_like(lengths)
    end = lengths
    while (is_wide := end - start >= width).any():
        text_idx = text_idx[is_wide]
        start = start[is_wide]
        end = end[is_wide]
        bounds = (np.column_stack([start, end]) + offsets[text_idx, None]).ravel()
        min_priority = np.minimum.reduceat(priorities[: bounds[-1] + 1], bounds)[::2]
        centre = ((min_priority * _INVERSE_MULTIPLIER) & _LOW_32_BITS_MASK).view(
            np.int64
        )
        yield text_idx, start, centre, end
        children = ((text_idx, text_idx), (start, centre + 1), (centre, end))
        text_idx, start, end = (
            np.column_stack(child_pair).ravel() for child_pair in children
        )


def find_similar_spans(
    query: np.ndarray, candidate: np.ndarray, width: int, threshold: Fraction
) -> list[tuple[int, int, bool]]:
    """Return the (start, end, verbatim) spans of ``query`` similar to the aligned ``candidate``.

    Two windows of ``width`` tokens are similar if enough tokens match for their multiset Jaccard
    similarity to reach the threshold. Overlapping windows are merged and trimmed to their matched
    tokens. Exact matches are also returned, flagged as verbatim. Every span is at least ``width``
    tokens long.
    """
    length = min(len(query), len(candidate))
    query = query[:length]
    candidate = candidate[:length]
    is_equal = query == candidate
    if length < width or is_equal.all():
        return [(0, length, True)] if length >= width else []

    min_matches = pairs_needed(width, threshold)
    query_pos, candidate_pos = _match_tokens(
        query, candidate, is_equal, width - min_matches
    )
    if len(query_pos) < min_matches:
        return []
    first_window = np.maximum(np.maximum(query_pos, candidate_pos) - width + 1, 0)
    stop_window = np.minimum(query_pos, candidate_pos) + 1
    deltas = np.bincount(first_window, minlength=length + 1) - np.bincount(
        stop_window, minlength=length + 1
    )
    is_similar = np.cumsum(deltas)[: length - width + 1] >= min_matches

    spans = [(start, end, True) for start, end in _find_true_runs(is_equal)]
    for start, end in merge_spans(
        [(first, end - 1 + width) for first, end in _find_true_runs(is_similar)]
    ):
        first, stop = np.searchsorted(query_pos, [start, end])
        spans.append((int(query_pos[first]), int(query_pos[stop - 1]) + 1, False))
    unique_spans = {span[:2]: span for span in reversed(spans)}
    return [span for span in unique_spans.values() if span[1] - span[0] >= width]


def find_candidate_pairs(
    queries: Sequence[np.ndarray],
    candidates: Sequence[np.ndarray],
    width: int,
    threshold: Fraction,
) -> np.ndarray:
    """Return the indices of the aligned pairs in which ``find_similar_spans`` might find a span.
    Any token with an equal token nearby counts as matched, so the check can be vectorized.
    """
    min_matches = pairs_needed(width, threshold)
    lengths = [min(len(a), len(b)) for a, b in zip(queries, candidates)]
    left, right = (
        np.concatenate([a[:n] for a, n in zip(side, lengths)])
        for side in (queries, candidates)
    )
    is_matched = left == right
    for offset in range(1, width - min_matches + 1):
        is_matched[offset:] |= left[offset:] == right[:-offset]
        is_matched[:-offset] |= left[:-offset] == right[offset:]
    window_starts = np.flatnonzero(
        _rolling_sums(is_matched, 0, width - 1) >= min_matches
    )
    ends = np.cumsum(lengths)
    first, stop = np.searchsorted(window_starts, [ends - lengths, ends - width + 1])
    return np.flatnonzero(first < stop)


def find_candidate_matches(
    queries: Sequence[np.ndarray],
    target_masks: Sequence[np.ndarray],
    candidates: Sequence[np.ndarray],
    width: int,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (query index, candidate indices) for the candidates that might, at any shift, share a
    span covering one of the query's target tokens.

    Initially, every token found in any candidate counts as matched. Tokens are then removed, rarest
    first, until no such span remains. A matching candidate must contain a removed token, so tokens
    common to all candidates produce no matches unless they alone form a span over a target token.
    """
    candidate_idx = enumerate_groups(
        np.array([len(candidate) for candidate in candidates])
    )[0]
    postings = np.sort(
        np.concatenate(candidates).astype(np.int64) << 32 | candidate_idx
    )
    postings = postings[np.diff(postings, prepend=postings[:1] - 1) != 0]
    indexed_tokens = (postings >> 32).astype(np.int32)
    candidate_idx = postings.astype(np.int32)

    tokens = np.concatenate(queries).astype(np.int32, copy=False)
    starts = np.searchsorted(indexed_tokens, tokens)
    counts = np.searchsorted(indexed_tokens, tokens, "right") - starts
    query_idx = enumerate_groups(np.array([len(query) for query in queries]))[0]
    positions = np.arange(len(tokens)) + query_idx * max_pair_gap(width, threshold)
    targets = positions[np.concatenate(target_masks)]
    remaining = np.flatnonzero(counts)
    is_removed = np.zeros(len(tokens), bool)
    max_count = 1
    while len(
        remaining := remaining[
            _indices_in_target_spans(positions[remaining], targets, width, threshold)
        ]
    ):
        is_rare = counts[remaining] <= max_count
        is_removed[remaining[is_rare]] = True
        remaining = remaining[~is_rare]
        max_count = 2 * max_count

    removed_idx = np.flatnonzero(is_removed)
    query_ids, bounds = np.unique(query_idx[removed_idx], return_index=True)
    for query_id, probes in zip(query_ids.tolist(), np.split(removed_idx, bounds[1:])):
        probes = probes[np.unique(tokens[probes], return_index=True)[1]]
        probe_idx, offset = enumerate_groups(counts[probes])
        yield query_id, np.unique(candidate_idx[starts[probes][probe_idx] + offset])


def _indices_in_target_spans(
    positions: np.ndarray, targets: np.ndarray, width: int, threshold: Fraction
) -> np.ndarray:
    """Return the indices of the sorted match ``positions`` that lie in a span covering a target."""
    min_matches = pairs_needed(width, threshold)
    last_pos = positions[min_matches - 1 :]
    first_pos = positions[: len(last_pos)]
    fits_window = last_pos - first_pos < width
    starts = last_pos[fits_window] - width + 1
    ends = first_pos[fits_window] + width
    has_gap = starts[1:] > ends[:-1]
    first = np.searchsorted(positions, np.append(starts[:1], starts[1:][has_gap]))
    stop = np.searchsorted(positions, np.append(ends[:-1][has_gap], ends[-1:]))
    start = positions[first]
    end = positions[stop - 1] + 1
    is_target_span = (end - start >= width) & (
        np.searchsorted(targets, end) > np.searchsorted(targets, start)
    )
    span_idx, offset = enumerate_groups((stop - first)[is_target_span])
    return first[is_target_span][span_idx] + offset


def select_prefix_tokens(
    positions: np.ndarray, counts: np.ndarray, width: int, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Select the prefix-filter tokens needed to find every match for a text's windows.

    Only the tokens at ``positions`` occur in candidates, ``counts`` times each. If a window has k
    of them and needs n matched tokens, every match contains one of its k - n + 1 rarest. Returns
    each selected token's index in ``positions``, and the first and last position its windows can
    match.
    """
    min_matches = pairs_needed(width, threshold)
    if len(positions) < min_matches:
        return (np.zeros(0, np.int64),) * 3
    frequencies = np.bincount(positions, counts, minlength=positions.max() + width)
    shared_pos = np.flatnonzero(frequencies)
    n_before = np.concatenate([[0], np.cumsum(frequencies > 0)])
    slack = n_before[width:] - n_before[:-width] - min_matches
    for start, end in merge_spans(
        [(first, end - 1 + width) for first, end in _find_true_runs(slack >= 0)]
    ):
        if shared_pos[n_before[end] - 1] - shared_pos[n_before[start]] + 1 < width:
            slack[start:end] = -1

    by_frequency = shared_pos[np.argsort(frequencies[shared_pos], kind="stable")]
    rank = np.full(len(frequencies), len(shared_pos), np.int32)
    rank[by_frequency] = np.arange(len(shared_pos))
    window_ranks = np.lib.stride_tricks.sliding_window_view(rank, width)
    min_pos = np.full(len(frequencies), len(frequencies))
    max_pos = np.full(len(frequencies), -1)
    eligible_starts = np.flatnonzero(slack >= 0)
    for batch_start in range(0, len(eligible_starts), _WINDOW_BATCH_SIZE):
        starts = eligible_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
        window_idx, offset = enumerate_groups(slack[starts] + 1)
        prefix_pos = by_frequency[np.sort(window_ranks[starts])[window_idx, offset]]
        np.minimum.at(min_pos, prefix_pos, shared_pos[n_before[starts]][window_idx])
        np.maximum.at(
            max_pos, prefix_pos, shared_pos[n_before[starts + width] - 1][window_idx]
        )
    selected = np.flatnonzero(max_pos[positions] >= 0)
    return selected, min_pos[positions[selected]], max_pos[positions[selected]]


def flag_nearby_repeats(
    tokens: np.ndarray, positions: np.ndarray, max_distance: int
) -> np.ndarray:
    """Flag tokens that also occur at most ``max_distance`` positions earlier. The input must be
    sorted by position."""
    order = np.argsort(tokens, kind="stable")
    is_repeat = np.zeros(len(tokens), bool)
    is_repeat[order[1:]] = (np.diff(tokens[order]) == 0) & (
        np.diff(positions[order]) <= max_distance
    )
    return is_repeat


def find_candidate_shifts(
    query: np.ndarray,
    candidate: np.ndarray,
    shifts: np.ndarray,
    target_mask: np.ndarray,
    width: int,
    threshold: Fraction,
) -> list[int]:
    """Return the distinct ``shifts`` into ``candidate`` at which ``find_similar_spans`` might cover
    a target token of ``query``. Any token with an equal token nearby counts as matched, which
    overestimates similarity but lets the check be vectorized across shifts."""
    min_matches = pairs_needed(width, threshold)
    max_gap = max_pair_gap(width, threshold)
    if len(query) < width:
        return []

    def meets_threshold(is_matched: np.ndarray) -> np.ndarray:
        return _rolling_sums(is_matched, 0, width - 1) >= min_matches

    def covers_target(is_matched: np.ndarray, is_similar: np.ndarray) -> np.ndarray:
        in_span = is_matched & (
            _rolling_sums(is_similar, width - 1 + max_gap, max_gap) > 0
        )
        start = in_span.argmax(axis=0)
        end = len(query) - in_span[::-1].argmax(axis=0)
        n_before = np.concatenate([[0], np.cumsum(target_mask)])
        return (
            is_similar.any(axis=0)
            & (end - start >= width)
            & (n_before[end] > n_before[start])
        )

    is_equal = query[:, None] == candidate
    is_shared = is_equal.any(axis=1)
    if not covers_target(is_shared, meets_threshold(is_shared)):
        return []
    shifts = np.unique(shifts)
    rows = np.arange(len(query))[:, None]
    cols = np.clip(rows + shifts, 0, len(candidate) - 1)
    in_bounds = cols == rows + shifts
    query_hits = in_bounds & (
        _rolling_sums(is_equal.T, width - min_matches, width - min_matches)[cols, rows]
        > 0
    )
    candidate_hits = in_bounds & (
        _rolling_sums(is_equal, width - min_matches, width - min_matches)[rows, cols]
        > 0
    )
    return shifts[
        covers_target(
            query_hits, meets_threshold(query_hits) & meets_threshold(candidate_hits)
        )
    ].tolist()


@cache
def pairs_needed(width: int, threshold: Fraction) -> int:
    return math.ceil(2 * width * threshold / (1 + threshold))


def max_pair_gap(width: int, threshold: Fraction) -> int:
    """Return the maximum distance, in either text, between consecutive token matches in a passage.
    Two windows may each have their maximum number of unmatched tokens between the matches, and both
    matches may be offset by the same amount."""
    return 4 * (width - pairs_needed(width, threshold)) + 1


def _rolling_sums(mask: np.ndarray, preceding: int, following: int) -> np.ndarray:
    """Sum each row with the ``preceding`` rows before it and the ``following`` rows after it."""
    totals = np.zeros(
        (preceding + 1 + len(mask) + following, *mask.shape[1:]), np.int32
    )
    totals[preceding + 1 : preceding + 1 + len(mask)] = mask
    np.cumsum(totals, axis=0, out=totals)
    return totals[preceding + 1 + following :] - totals[: len(mask)]


def _match_tokens(
    query: np.ndarray, candidate: np.ndarray, is_equal: np.ndarray, max_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match equal tokens one-to-one, nearest first, at most ``max_offset`` positions apart."""
    candidate_pos = np.where(is_equal, np.arange(len(query)), -1)
    is_used = is_equal.copy()
    unmatched = np.flatnonzero(~is_equal)
    shifted_pos = (
        unmatched
        + np.array(sorted(range(-max_offset, max_offset + 1), key=abs))[:, None]
    )
    positions = shifted_pos % len(query)
    can_match = (positions == shifted_pos) & (candidate[positions] == query[unmatched])
    for i in np.flatnonzero(can_match.any(axis=1)):
        is_new = can_match[i] & (candidate_pos[unmatched] < 0) & ~is_used[positions[i]]
        candidate_pos[unmatched[is_new]], is_used[positions[i, is_new]] = (
            positions[i, is_new],
            True,
        )
    query_pos = np.flatnonzero(candidate_pos >= 0)
    return query_pos, candidate_pos[query_pos]


def _find_true_runs(mask: np.ndarray) -> list[list[int]]:
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()
