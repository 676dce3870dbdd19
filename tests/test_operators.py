"""Tests comparing the generic operators with brute-force results on small random inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit

from nightledger.model import CARDS
from nightledger.operators import graph, spreading
from nightledger.operators.joins import repeat_rows
from nightledger.operators.sequences import match_neighbours
from nightledger.operators.similarity import find_similar_pairs
from nightledger.operators.slices import (
    HOT_OPERATIONS_THRESHOLD,
    HOT_VERSIONS_THRESHOLD,
    TimeSlices,
)
from nightledger.operators.timeline import Timeline
from nightledger.plans.networks import similar_clients
from tests.compare import to_row_multiset, run_sql
from tests.tables import OPEN_END, parse_timestamp, make_df, settings


def second(offset: int):
    return parse_timestamp("2024-03-10 02:00") + timedelta(seconds=offset)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("hot_versions", ["5", "1000"])
def test_timeline_resolves_nested_and_overlapping_versions(spark, hot_versions):
    rng = random.Random(3)
    history = [
        ("k0", "open", second(5), OPEN_END, "N"),
        ("k0", "no start", None, OPEN_END, "N"),
    ]
    for i in range(70):
        start = rng.randrange(50)
        interval = (second(start), second(start + rng.choice([-1, 0, 1, 3, 9, 30])))
        history.append(
            (f"k{i % 3}", f"a{rng.randrange(9)}", *interval, rng.choice("NNNY"))
        )
    lookups = [(f"k{key}", second(time)) for key in range(4) for time in range(-2, 85)]
    lookups += [
        ("k0", OPEN_END),
        ("k0", OPEN_END + timedelta(seconds=1)),
        ("k0", parse_timestamp("1700-01-01")),
    ]

    def get_account_as_of(key, time):
        matches = [
            row
            for row in history
            if row[0] == key and row[2] and row[2] <= time <= row[3]
        ]
        latest = max(matches, key=lambda row: (row[2], row), default=None)
        return latest[1] if latest and latest[4] == "N" else None

    with settings(spark, {HOT_VERSIONS_THRESHOLD.setting: hot_versions}):
        timeline = Timeline.of(
            make_df(spark, "cards_hist", history), CARDS, account="account"
        )
    assert timeline.slices.any_hot == (hot_versions == "5")
    joined_df = timeline.join(
        make_df(spark, "card string, time timestamp_ntz", lookups), "card", "time"
    )
    assert to_row_multiset(joined_df) == {
        (*lookup, get_account_as_of(*lookup)): 1 for lookup in lookups
    }


@pytest.mark.parametrize("piled_up", [False, True])
def test_match_neighbours_across_sparse_and_dense_slices(spark, piled_up):
    rng = random.Random(4)
    distinct_times = sorted({int(1000 * rng.paretovariate(0.6)) for _ in range(160)})
    times = distinct_times * 2 + [7000] * 1500 * piled_up
    rows = [
        (rng.choice("aaaaaab"), second(time), value) for value, time in enumerate(times)
    ]
    rows += [("cold", second(1), 1000), ("cold", second(2), 1001)]
    offsets = (-3, -1, 2)
    expected = Counter()
    for key in ("a", "b", "cold"):
        partition = dict(enumerate(sorted(row for row in rows if row[0] == key)))
        for index, row in partition.items():
            expected[
                *row, *(partition.get(index + offset, [None])[-1] for offset in offsets)
            ] += 1

    df = make_df(spark, "key string, time timestamp_ntz, value bigint", rows)
    with settings(spark, {HOT_OPERATIONS_THRESHOLD.setting: "25"}):
        slices = TimeSlices.measure(df, "key", "time", HOT_OPERATIONS_THRESHOLD)
    assert slices.any_hot and slices.piled_up == piled_up
    neighbours = {f"near_{abs(offset)}": ("value", offset) for offset in offsets}
    matched_df = match_neighbours(
        df, slices, "key", ["time", "value"], neighbours, lit(True)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert to_row_multiset(matched_df) == expected


def test_repeat_rows_produces_requested_number_of_copies(spark):
    counts = [1, 1023, 1024, 1025, 5000]
    df = make_df(spark, "value bigint, copies bigint", zip(counts, counts))
    assert to_row_multiset(repeat_rows(df, "copies")) == {
        (count,): count for count in counts
    }


def test_find_similar_pairs_matches_brute_force(spark):
    rng, alphabet = random.Random(5), "abя 😀"
    texts = {""}
    for length in [*range(1, 14), 29, 60]:
        text = "".join(rng.choices(alphabet, k=length))
        for _ in range(14):
            texts.add(text)
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", "", *alphabet])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
    candidates = (
        pair for pair in combinations(texts, 2) if abs(len(pair[0]) - len(pair[1])) <= 2
    )
    distances = {frozenset(pair): edit_distance(*pair) for pair in candidates}

    rows = [(1, text) for text in texts] + [(2, "a")]
    actual = find_similar_pairs(
        make_df(spark, "block bigint, text string", rows), "block", "text"
    ).collect()
    assert Counter((frozenset(row[1:3]), row.distance) for row in actual) == {
        (pair, distance): 1 for pair, distance in distances.items() if distance <= 2
    }


@pytest.mark.parametrize("folder", ["tangled_dir", "sample_dir"])
def test_similar_clients_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    blacklist = {
        row[0]
        for row in to_row_multiset(run_sql(data_dir, "FROM fact_blacklist"))
        if row[0]
    }
    clients = to_row_multiset(run_sql(data_dir, "FROM bank_clients"))
    normalized_clients = [
        (
            key,
            dob,
            " ".join(f"{last} {first} {middle or ''}".lower().split()),
            passport in blacklist,
        )
        for key, last, first, middle, dob, passport, *_ in clients
        if None not in (last, first, dob)
    ]
    expected = {
        (a[0], b[0], distance, a[3] != b[3]): 1
        for a, b in combinations(sorted(normalized_clients), 2)
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= 2
    }
    assert {distance for _, _, distance, _ in expected} == {0, 1, 2}
    assert to_row_multiset(similar_clients(spark, data_dir)) == expected


class TestGraphs:
    """Graph tests on a long chain, a cycle, a star and a random subgraph, with random node IDs."""

    draw = random.Random(6)
    nodes = draw.sample(range(-50, 200), 160)
    chain, cycle, star, tangle = nodes[:70], nodes[70:91], nodes[91:120], nodes[120:]
    pairs = [
        *pairwise(chain),
        *pairwise([*cycle, cycle[0]]),
        *zip(star[:1] * 28, star[1:]),
    ]
    pairs += draw.sample(list(combinations(tangle, 2)), 45)

    def distances_from(self, source: int) -> dict[int, int]:
        distances, queue = {source: 0}, [source]
        for node in queue:
            for neighbour in {
                a + b - node for a, b in self.pairs if node in (a, b)
            } - distances.keys():
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
        return distances

    def test_connected_components_matches_bfs(self, spark):
        edges_df = make_df(spark, "low bigint, high bigint", map(sorted, self.pairs))
        connected_nodes = {node for pair in self.pairs for node in pair}
        expected = {
            (node, min(self.distances_from(node))): 1 for node in connected_nodes
        }
        assert to_row_multiset(graph.connected_components(edges_df)) == expected

    def test_nearest_sources_converges_in_far_fewer_iterations_than_hops(
        self, spark, monkeypatch
    ):
        sources = [self.chain[0], self.cycle[0], self.cycle[10], self.star[3], 999]
        sources += self.tangle[:3]
        candidates = defaultdict(list)
        for source in sources:
            for node, distance in self.distances_from(source).items():
                candidates[node].append((distance, source))
        calls, materialize = [], graph.materialize
        monkeypatch.setattr(
            graph, "materialize", lambda df: calls.append(df) or materialize(df)
        )

        labels_df = graph.nearest_sources(
            make_df(spark, "a bigint, b bigint", self.pairs),
            make_df(spark, "node bigint, source bigint", zip(sources, sources)),
        )
        assert to_row_multiset(labels_df) == {
            (node, *min(labels)): 1 for node, labels in candidates.items()
        }
        assert len(calls) < len(self.chain) / 3

    def test_each_iteration_materializes_only_improved_labels(self, spark, monkeypatch):
        # Every interior path node has a leaf, so none can be contracted and each hop
        # takes one iteration.
        edges = [(n, n + 1) for n in range(4)] + [(n, 100 + n) for n in range(1, 4)]
        row_counts, materialize = [], graph.materialize

        def materialize_and_count(df):
            materialized_df = materialize(df)
            if "distance" in materialized_df.columns:
                row_counts.append(materialized_df.count())
            return materialized_df

        monkeypatch.setattr(graph, "materialize", materialize_and_count)
        monkeypatch.setattr(graph, "_UNMERGED_PASSES", 4)
        labels_df = graph.nearest_sources(
            make_df(spark, "a bigint, b bigint", edges),
            make_df(spark, "node bigint, source bigint", [(0, 0)]),
        )
        expected = [(n, n, 0) for n in range(5)] + [
            (100 + n, n + 1, 0) for n in range(1, 4)
        ]
        assert sorted(to_row_multiset(labels_df).elements()) == expected
        assert row_counts == [1, 1, 2, 2, 2, 1 + 1 + 2 + 2, 0]

    def test_splitting_high_degree_nodes_preserves_scores(self, spark, monkeypatch):
        monkeypatch.setattr(spreading, "_EDGES_PER_PART", 1)
        rows = [("a", "x", 1.0), ("b", "x", 0.0), ("b", "y", 0.0), ("c", "y", 0.0)]
        edges_df = make_df(spark, "left string, right string, prior double", rows)
        left_df, right_df = spreading.propagate_scores(edges_df, passes=2, restart=0.5)
        assert dict(right_df.collect()) == pytest.approx({"x": 7 / 16, "y": 1 / 16})
        assert dict(left_df.collect()) == pytest.approx(
            {"a": 23 / 32, "b": 1 / 8, "c": 1 / 32}
        )
