"""Comparing two bounded blocks of sets with each other inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LINK_COUNTS_SCHEMA = "doc_id long, n_links long, root long"
PAIRS_SCHEMA = "doc_id long, other_id long, n_shared long, n_union long"

_MAX_MATRIX_CELLS = 1 << 22


class SetBlock(NamedTuple):
    """Sets laid end to end, each standing for ``copies`` documents."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    elements: np.ndarray


def count_links(
    tiles: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Per tile and linked set: how many documents it links with there, and the least id that it is
    connected to there. The output is linear in the tile's sets, however many links they have.
    """
    for batch in tiles:
        parts = []
        for left, right, a, b, _, _ in _iter_tile_links(batch, threshold):
            ids, ends = np.unique(
                np.concatenate([left.ids[a], right.ids[b]]), return_inverse=True
            )
            partners = np.concatenate([right.copies[b], left.copies[a]])
            n_links = np.bincount(ends, partners).astype(np.int64)
            parts.append(
                (
                    ids,
                    n_links,
                    ids[_find_component_roots(ends, np.roll(ends, len(a)), len(ids))],
                )
            )
        yield from _to_record_batches(parts, LINK_COUNTS_SCHEMA)


def list_pairs(
    tiles: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Every link of every tile, with the smaller id first."""
    for batch in tiles:
        for left, right, a, b, shared, union in _iter_tile_links(batch, threshold):
            ends = left.ids[a], right.ids[b]
            yield from _to_record_batches(
                [(np.minimum(*ends), np.maximum(*ends), shared, union)], PAIRS_SCHEMA
            )


def _iter_tile_links(batch: pa.RecordBatch, threshold: Fraction) -> Iterator[tuple]:
    """For each tile with links: both blocks, the places of the linked sets in them, and the sizes
    of their intersections and unions. Without a right block, the left is compared with itself.
    """
    for left, other in zip(_iter_blocks(batch["left"]), _iter_blocks(batch["right"])):
        right = other or left
        shared = _intersection_sizes(left, right)
        union = left.sizes[:, None] + right.sizes - shared
        linked = shared * threshold.denominator >= union * threshold.numerator
        a, b = np.nonzero(linked if other else np.triu(linked, 1))
        if len(a):
            yield left, right, a, b, shared[a, b], union[a, b]


def _iter_blocks(column: pa.ListArray) -> Iterator[SetBlock | None]:
    ids, copies, sets = column.flatten().flatten()
    ids = ids.to_numpy()
    copies = copies.to_numpy()
    elements = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    end = 0
    for length in column.value_lengths().fill_null(0).to_pylist():
        rows, end = slice(end, end + length), end + length
        own_elements = elements[starts[rows.start] : starts[end]]
        yield (
            SetBlock(ids[rows], copies[rows], sizes[rows], own_elements)
            if length
            else None
        )


def _intersection_sizes(left: SetBlock, right: SetBlock) -> np.ndarray:
    """The product of the blocks' incidence matrices, a bounded number of columns at a time."""
    distinct, columns = np.unique(
        np.append(left.elements, right.elements), return_inverse=True
    )
    sides = list(zip((left, right), np.split(columns, [len(left.elements)])))
    width = min(len(distinct), _MAX_MATRIX_CELLS // max(len(left.ids), len(right.ids)))

    def incidence(block: SetBlock, column: np.ndarray) -> np.ndarray:
        inside = (column >= 0) & (column < width)
        matrix = np.zeros((len(block.ids), width), np.float32)
        matrix[
            np.repeat(np.arange(len(block.ids)), block.sizes)[inside], column[inside]
        ] = 1
        return matrix

    shared = np.zeros((len(left.ids), len(right.ids)), np.int64)
    for start in range(0, len(distinct), width):
        own, other = (incidence(block, column - start) for block, column in sides)
        shared += (own @ other.T).astype(np.int64)
    return shared


def _find_component_roots(
    nodes: np.ndarray, neighbours: np.ndarray, count: int
) -> np.ndarray:
    """The least node that each of ``count`` nodes is connected to, given edges both ways."""
    roots = np.arange(count)
    while (roots[nodes] != roots[neighbours]).any():
        np.minimum.at(roots, nodes, roots[neighbours])
        roots = roots[roots]
    return roots


def _to_record_batches(parts: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    if parts:
        names = [field.split()[0] for field in schema.split(",")]
        yield pa.record_batch([np.concatenate(column) for column in zip(*parts)], names)
