"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for sets of 64-bit hashes.

Two sets that meet the similarity threshold have a Hamming distance of at most k, where k depends on
their sizes. Sets are grouped into size bands. For each band the hash range is split into more than
k / 2 partitions, so two similar sets differ in at most one element of some partition. Each
partition is further split into three cells, and every two-cell subset produces a signature: the
subset that excludes the differing element is identical in both sets.

Nearly empty subsets would cause false positives between unrelated sets. To limit these, extra
partitions are allocated and a set emits signatures only for its largest subsets, just enough that
k differences cannot change them all. Two similar sets then both emit the signature of the largest
subset they have in common.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

import numpy as np

from nightledger.llm.words import mix64

_CELLS_PER_PARTITION = 3
_SUBSETS = np.array(
    list(combinations(range(_CELLS_PER_PARTITION), _CELLS_PER_PARTITION - 1))
)
_PARTITION_HEADROOM_FACTOR = 1.25


def compute_signatures(elements: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the signatures of a sorted, non-empty set. Two sets whose Jaccard similarity is at
    least ``threshold`` always share a signature in the larger set's size band."""
    size, (numerator, denominator) = len(elements), threshold.as_integer_ratio()
    max_match_size = size * denominator // numerator

    def max_hamming_distance(combined_size: int) -> int:
        return combined_size * (denominator - numerator) // (denominator + numerator)

    signatures = []
    for band in range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1):
        band_max_size = 1 << band
        n_partitions = math.ceil(
            (max_hamming_distance(2 * band_max_size) + 1)
            * _PARTITION_HEADROOM_FACTOR
            / 2
        )
        hashes, subset_sizes = _enumerate_subsets(elements, n_partitions, band)
        selected = _select_covering_subsets(
            subset_sizes,
            max_hamming_distance(size + min(band_max_size, max_match_size)),
        )
        signatures.append(hashes[selected])
    return np.concatenate(signatures)


def _enumerate_subsets(
    elements: np.ndarray, n_partitions: int, band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of subset hashes and a (partition, subset) matrix of element counts."""
    cells = ((elements >> 32) * (n_partitions * _CELLS_PER_PARTITION) >> 32).view(
        np.int64
    )
    counts = np.bincount(cells, minlength=n_partitions * _CELLS_PER_PARTITION)
    sums = np.zeros(n_partitions * _CELLS_PER_PARTITION, np.uint64)
    np.add.at(sums, cells, elements)

    def sum_by_subset(cell_values: np.ndarray) -> np.ndarray:
        return sum(
            cell_values.reshape(n_partitions, _CELLS_PER_PARTITION)[:, members]
            for members in _SUBSETS.T
        )

    salts = np.arange(n_partitions * len(_SUBSETS), dtype=np.uint64) << 8 | band
    return mix64(sum_by_subset(sums).ravel() + salts), sum_by_subset(counts)


def _select_covering_subsets(subset_sizes: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the flat indices of just enough subsets, taken largest first, that at least one is
    unchanged by any ``max_distance`` differences. One difference can change all but one subset of
    a partition; changing the last requires a second."""
    order = np.argsort(-subset_sizes.ravel(), kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    ranks_by_subset = ranks.reshape(subset_sizes.shape).T.copy()
    cutoff_ranks = np.sort(
        np.concatenate([ranks_by_subset.min(0), ranks_by_subset.max(0)])
    )
    return order[: cutoff_ranks[max_distance] + 1]
