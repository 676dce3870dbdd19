"""Words and word n-grams of many texts at once, as numpy arrays inside a task.

Texts arrive as UTF-8 bytes. Only A-Z is lower-cased and only ASCII separates words, so nothing
has to be decoded. Words and n-grams are represented by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, coalesce, lit, when

SPANS_TYPE = "array<struct<start: long, end: long>>"

_CHUNK_BYTES = 1 << 19


def _build_translation_table(separators: bytes) -> bytes:
    return re.sub(separators, b" ", bytes(range(256)).lower())


# Translation tables that turn every separator into a space.
NON_WHITESPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words(NamedTuple):
    """Word i is ``data[starts[i]:ends[i]]``; text t has the words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def spelled(self, first: int, count: int) -> list[bytes]:
        return self.data[self.starts[first] : self.ends[first + count - 1]].split()


def split(texts: Sequence[bytes], alphabet: bytes) -> Words:
    data = b" ".join([b"", *texts, b" " * 8]).translate(alphabet)
    inside = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return Words(data, starts, ends, np.searchsorted(starts, origins))


def split_in_chunks(texts: pa.Array, alphabet: bytes) -> Iterator[Words]:
    """The words of a binary column, so few whole texts at a time that the arrays stay small."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1])
        if size >= _CHUNK_BYTES:
            yield split(chunk, alphabet)
            chunk, size = [], 0
    if chunk:
        yield split(chunk, alphabet)


def mix64(values: np.ndarray) -> np.ndarray:
    """The bijective 64-bit finaliser of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end, each element's group and place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def word_hashes(words: Words) -> np.ndarray:
    """A hash of each whole word, which is read eight bytes at a time."""
    octets = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    counts = (words.ends - words.starts + 7) >> 3
    word, nth = enumerate_groups(counts)
    at = words.starts[word] + 8 * nth
    left = (words.ends[word] - at).view(np.uint64)
    pieces = mix64(mix64(octets[at] << (64 - 8 * np.minimum(left, 8))) + left)
    return np.diff(np.cumsum(pieces)[np.cumsum(counts) - 1], prepend=np.uint64(0))


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, by the place of the first."""
    runs = np.full(max(len(hashes) - length + 1, 0), length, np.uint64)
    for offset in range(length):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += hashes[offset : offset + len(runs)]
    return mix64(runs)


def shingle_sequences(words: Words, length: int) -> Iterator[np.ndarray]:
    """Each text's n-grams in order. A text of fewer words, but not none, is a single one."""
    hashes = word_hashes(words)
    runs = rolling_hashes(hashes, length)
    for first, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - first >= length:
            yield runs[first : end - length + 1]
        else:
            yield rolling_hashes(hashes[first:end], max(end - first, 1))


def build_hash_prefilter(members: np.ndarray) -> np.ndarray:
    """A table by the low bits of a hash, which rules out most non-members in one lookup."""
    sieve = np.zeros(max(1 << 16, 8 << len(members).bit_length()), bool)
    sieve[members.view(np.int64) & (len(sieve) - 1)] = True
    return sieve


def find_members(
    hashes: np.ndarray, members: np.ndarray, sieve: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The places of the hashes that are among the sorted ``members``, and their first places
    there."""
    places = np.flatnonzero(sieve[hashes.view(np.int64) & (len(sieve) - 1)])
    slots = np.minimum(np.searchsorted(members, hashes[places]), len(members) - 1)
    found = members[slots] == hashes[places]
    return places[found], slots[found]


def merge_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as disjoint spans in order. Ends are exclusive."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def count_span_words(spans: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def remove_spans(text: Column, spans: Column, alphabet: bytes) -> Column:
    """The text without its disjoint, ordered spans of words. What stands between a span and the
    words around it stays. Texts without spans do not leave the JVM."""

    def cut(whole: bytes, doomed: list[dict]) -> bytes:
        words = split([whole], alphabet)
        kept_from = [0, *(words.ends[span["end"] - 1] - 1 for span in doomed)]
        kept_to = [*(words.starts[span["start"]] - 1 for span in doomed), len(whole)]
        return b"".join(whole[start:end] for start, end in zip(kept_from, kept_to))

    @arrow_udf("binary")
    def cut_all(texts: pa.Array, doomed: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), doomed.to_pylist())
        return pa.array(
            [whole and cut(whole, some) for whole, some in rows], pa.binary()
        )

    affected = when(F.size(spans) > 0, text.cast("binary"))
    return coalesce(cut_all(affected, spans).cast("string"), text)
