"""Exact Jaccard similarity self-join of documents on their sets of word shingles (n-grams).

1. Documents with identical sets form an equivalence class, represented by its minimum id.
2. Representatives that share a PartEnum signature are candidates; there are no false negatives.
3. Candidate pairs are not enumerated. Candidates are clustered by their most frequent signature
   (``anchor``), clusters are split into subclusters (``family``) and then into blocks of bounded
   size, and the blocks of subclusters that share any signature are compared one tile (block pair)
   at a time. Each pair is compared once, however many signatures it shares.
4. In a large cluster of near-duplicates, the sets within half the allowed distance of the centroid
   form a clique (``circle``) by the triangle inequality, so their links are counted without
   pairwise comparisons.
5. When only connected components are needed, that radius doubles: all sets linked to the cluster's
   medoid are in one component, whether or not they are linked to each other.

Words are whitespace-delimited, with A-Z lowercased. A text shorter than the shingle size has one
shingle. Texts are never truncated. Null or empty texts and rows with a null id have no links.
Duplicate rows count as copies of each other. Different texts with the same id form one graph node,
which can be linked through either text. Other columns are ignored, and empty input is supported.
The threshold is inclusive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from nightledger.llm import partenum, tiles, words
from nightledger.llm.collisions import Keys, find_colliding_keys
from nightledger.llm.tables import (
    broadcast_if_small,
    document_key,
    alias_passthrough_columns,
    materialize_low_footprint,
    restore_columns_with_results,
)
from nightledger.operators.graph import connected_components
from nightledger.operators.joins import lookup_join, union_all

# Target block size in shingles. Each set also adds a fixed overhead.
BLOCK_SHINGLES = 1 << 17
_SHINGLES_PER_SET = 256
# Minimum size of a large cluster, and the approximate sample size used to compute its centroid.
CROWD = 64


class _Candidates(NamedTuple):
    """Output of candidate generation.

    ``members``: document, n_shingles, class_id and copies (class size) for every input row.
    ``holders``: inverted index (key, doc_id) of the shared signatures.
    ``sets``: doc_id, copies, anchor, crowd (cluster size) and shingles for each candidate.
    """

    members: DataFrame
    holders: DataFrame
    sets: DataFrame


def find_similar_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a connected component of similar documents.

    Returns ``document`` (see ``document_key``), ``n_shingles``, ``component_id`` (the minimum id in
    the component) and ``n_links`` (the number of other rows with similarity >= ``threshold``).
    """
    exact_threshold = _as_fraction(threshold)
    candidates = _find_candidates(docs, shingle_words, exact_threshold)
    return _assign_components(
        candidates,
        _with_cliques(
            candidates.sets,
            _compute_centroids(candidates.sets),
            (1 + exact_threshold) / 2,
        ),
        exact_threshold,
    )


def find_connected_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows of ``find_similar_groups``, with ``is_linked`` instead of ``n_links``.

    The components are the same, but clustered near-duplicates are compared with their medoid rather
    than with each other. Counting their links would require comparing most pairs.
    """
    exact_threshold = _as_fraction(threshold)
    candidates = _find_candidates(docs, shingle_words, exact_threshold)
    groups = _assign_components(
        candidates,
        _with_cliques(
            candidates.sets, _compute_medoids(candidates.sets), exact_threshold
        ),
        exact_threshold,
    )
    return groups.withColumn("is_linked", col("n_links") > 0).drop("n_links")


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of classes (doc_id < other_id, n_shared, n_union) and each row's
    class (doc_id, class_id). A cluster of n near-duplicates produces about n * n / 2 pairs;
    ``find_similar_groups`` avoids materializing them."""
    exact_threshold = _as_fraction(threshold)
    candidates = _find_candidates(docs, shingle_words, exact_threshold)
    sets = candidates.sets.withColumn("circle", lit(None).cast("long"))
    pairs = _tiles(sets, _assign_subclusters(sets), candidates.holders).mapInArrow(
        partial(tiles.list_pairs, threshold=exact_threshold), tiles.PAIRS_SCHEMA
    )
    class_id = coalesce("class_id", "document.doc_id").alias("class_id")
    return pairs, candidates.members.select("document.doc_id", class_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one copy of the minimum-id row of each connected component, preserving all columns."""
    is_first = (col("document.doc_id") == col("component_id")).alias("is_first")
    duplicates = materialize_low_footprint(
        find_connected_groups(docs, shingle_words, threshold)
        .filter("is_linked")
        .groupBy("document", is_first)
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    n_rows, n_repeated = duplicates.agg(count("*"), count_if("is_first")).first()
    keyed = alias_passthrough_columns(docs).select("*", document_key())
    marked = keyed.join(broadcast_if_small(duplicates, n_rows), "document", "left")
    deduplicated = marked.filter("is_first IS NULL")
    if n_repeated:
        deduplicated = deduplicated.unionByName(
            marked.filter("is_first").dropDuplicates(["document"])
        )
    return restore_columns_with_results(deduplicated, docs)


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for chunk in words.split_in_chunks(texts, words.NON_WHITESPACE):
        for sequence in words.shingle_sequences(chunk, shingle_words):
            ordered = np.sort(sequence)
            yield np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )


def _find_candidates(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> _Candidates:
    @arrow_udf("n_shingles long, digest binary")
    def summarize_shingles(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, shingle_words)
        rows = [(len(shingles), hashlib.sha1(shingles).digest()) for shingles in sets]
        return pa.array(
            rows, pa.struct({"n_shingles": pa.int64(), "digest": pa.binary()})
        )

    @arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        sets = [
            shingles.view(np.int64) for shingles in _shingle_sets(texts, shingle_words)
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    def generate_signatures(batch: pa.RecordBatch) -> Iterator[Keys]:
        sets = _shingle_sets(batch["text"], shingle_words)
        for doc_id, shingles in zip(batch["doc_id"].to_pylist(), sets):
            if doc_id is not None and len(shingles):
                keys = partenum.compute_signatures(shingles, threshold)
                yield keys, np.full(len(keys), doc_id)

    texts = docs.select(document_key(), col("text").cast("binary"))
    summaries = materialize_low_footprint(
        texts.select("document", inline(array(summarize_shingles("text"))))
    )
    is_linkable = expr("n_shingles > 0 AND document.doc_id IS NOT NULL")
    classes = materialize_low_footprint(
        summaries.filter(is_linkable)
        .groupBy("digest")
        .agg(F.min("document").alias("first"), count("*").alias("copies"))
    )
    members = lookup_join(summaries, classes, "digest", condition=is_linkable)

    collisions = find_colliding_keys(
        texts.select("document.doc_id", "text"), generate_signatures
    )
    postings = materialize_low_footprint(
        lookup_join(collisions, classes.select("first.doc_id"), "doc_id", "left_semi")
    )
    shared_keys = postings.groupBy("key").count().filter("count > 1")
    postings = materialize_low_footprint(
        lookup_join(postings, shared_keys, "key", "inner")
    )

    anchors = postings.groupBy("doc_id").agg(
        F.max(struct("count", "key"))["key"].alias("anchor")
    )
    cluster_sizes = anchors.groupBy("anchor").agg(count("*").alias("crowd"))
    representatives = classes.selectExpr("first AS document", "first.doc_id", "copies")
    candidates = materialize_low_footprint(
        lookup_join(anchors, cluster_sizes, "anchor").join(representatives, "doc_id")
    )
    sets = (
        texts.join(broadcast_if_small(candidates, candidates.count()), "document")
        .distinct()
        .select(
            "doc_id",
            "copies",
            "anchor",
            "crowd",
            extract_shingles("text").alias("shingles"),
        )
    )
    return _Candidates(
        members.selectExpr(
            "document", "n_shingles", "first.doc_id AS class_id", "copies"
        ),
        postings.drop("count"),
        materialize_low_footprint(sets),
    )


def _assign_components(
    candidates: _Candidates, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each row's component and link count, treating sets in one ``circle`` as a clique."""
    subclusters = _assign_subclusters(sets)
    tile_links = _tiles(sets, subclusters, candidates.holders).mapInArrow(
        partial(tiles.count_links, threshold=threshold), tiles.LINK_COUNTS_SCHEMA
    )
    links = materialize_low_footprint(
        tile_links.unionByName(_count_clique_links(subclusters))
    )

    edges = links.filter("doc_id > root").selectExpr("doc_id AS high", "root AS low")
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    classes = (
        union_all([links, components])
        .groupBy(col("doc_id").alias("class_id"))
        .agg(F.sum("n_links").alias("n_links"), F.min("component").alias("component"))
    )
    return lookup_join(candidates.members, classes, "class_id").selectExpr(
        "document",
        "n_shingles",
        "coalesce(component, class_id, document.doc_id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
    )


def _compute_centroids(sets: DataFrame) -> DataFrame:
    """Compute each large cluster's centroid (``centre``): the shingles in most of its sampled sets.

    Results are exact for any centroid; a good one only reduces the number of comparisons.
    """
    sampled_sets = sets.filter(
        f"crowd >= {CROWD} AND pmod(xxhash64(doc_id), crowd) < {CROWD}"
    )
    return materialize_low_footprint(
        sampled_sets.withColumn("voters", count("*").over(Window.partitionBy("anchor")))
        .select("anchor", "voters", explode("shingles").alias("shingle"))
        .groupBy("anchor", "voters", "shingle")
        .count()
        .filter("2 * count > voters")
        .groupBy("anchor")
        .agg(sort_array(collect_list("shingle")).alias("centre"))
    )


def _compute_medoids(sets: DataFrame) -> DataFrame:
    """Like ``_compute_centroids``, but replace each centroid with the nearest set in the corpus."""
    centroids = _compute_centroids(sets).withColumn("centre_hash", xxhash64("centre"))
    n_shared, total_size = _overlap_with_centroid()
    medoids = (
        lookup_join(sets.filter(col("crowd") >= CROWD), centroids, "anchor", "inner")
        .groupBy("centre_hash")
        .agg(
            min_by("shingles", struct(-n_shared / total_size, "doc_id")).alias("centre")
        )
    )
    return materialize_low_footprint(
        centroids.drop("centre").join(medoids, "centre_hash").drop("centre_hash")
    )


def _with_cliques(
    sets: DataFrame, centroids: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Add the clique id ``circle``: the centroid's hash if the set's similarity to the centroid is
    at least ``min_similarity``, otherwise null."""
    (n_shared, total_size), (numerator, denominator) = (
        _overlap_with_centroid(),
        min_similarity.as_integer_ratio(),
    )
    clique_id = when(
        n_shared * (denominator + numerator) >= total_size * numerator,
        xxhash64("centre"),
    )
    return (
        lookup_join(sets, centroids, "anchor")
        .withColumn("circle", clique_id)
        .drop("centre")
    )


def _overlap_with_centroid() -> tuple[Column, Column]:
    """Return the intersection size of a set and its centroid, and the sum of their sizes."""
    n_shared = array_size(array_intersect("shingles", "centre"))
    return n_shared.cast("long"), (array_size("shingles") + array_size("centre")).cast(
        "long"
    )


def _subcluster_key() -> Column:
    return xxhash64("anchor", "circle").alias("family")


def _assign_subclusters(sets: DataFrame) -> DataFrame:
    load = (size("shingles") + _SHINGLES_PER_SET).alias("load")
    return materialize_low_footprint(
        sets.select("doc_id", "copies", "circle", _subcluster_key(), load)
    )


def _tiles(sets: DataFrame, families: DataFrame, holders: DataFrame) -> DataFrame:
    """Return the block pairs (left, right) to compare; right is null for a self-comparison."""
    n_blocks = least(ceil(F.sum("load") / BLOCK_SHINGLES), count("*"))
    block_counts = families.groupBy("family").agg(n_blocks.alias("n_blocks"))
    blocks = materialize_low_footprint(
        lookup_join(sets.select("*", _subcluster_key()), block_counts, "family")
        .groupBy(
            "family", "circle", pmod(xxhash64("doc_id"), "n_blocks").alias("block")
        )
        .agg(collect_list(struct("doc_id", "copies", "shingles")).alias("sets"))
    )
    subcluster_signatures = (
        holders.join(families, "doc_id").select("key", "family", "circle").distinct()
    )
    subcluster_pairs = (
        subcluster_signatures.alias("a")
        .join(subcluster_signatures.alias("b"), "key")
        .filter("a.family <= b.family AND NOT coalesce(a.circle = b.circle, false)")
        .selectExpr("a.family", "b.family AS other")
        .distinct()
    )
    cross_tiles = (
        lookup_join(
            subcluster_pairs, block_counts.toDF("other", "n_blocks"), "other", "inner"
        )
        .withColumn("other_block", explode(expr("sequence(0, n_blocks - 1)")))
        .join(block_counts.toDF("family", "own_blocks"), "family")
        .withColumn("block", explode(expr("sequence(0, own_blocks - 1)")))
        .filter("family < other OR block < other_block")
        .join(blocks.selectExpr("family", "block", "sets AS left"), ["family", "block"])
        .join(
            blocks.selectExpr(
                "family AS other", "block AS other_block", "sets AS right"
            ),
            ["other", "other_block"],
        )
    )
    self_tiles = blocks.filter("circle IS NULL AND size(sets) > 1").selectExpr(
        "sets AS left"
    )
    return union_all([cross_tiles.select("left", "right"), self_tiles])


def _count_clique_links(families: DataFrame) -> DataFrame:
    members = families.filter("circle IS NOT NULL")
    cliques = members.groupBy("circle").agg(
        F.sum("copies").alias("size"), F.min("doc_id").alias("root")
    )
    return lookup_join(members, cliques, "circle").selectExpr(
        "doc_id", "size - copies AS n_links", "root"
    )
