"""Tests for connected components and k-core extraction."""

from __future__ import annotations

from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from starlode.operators import core
from starlode.operators.baskets import ID_KINDS
from starlode.operators.graph import connected_components
from starlode.queries.baskets import dense_interaction_core
from tests import brute_force
from tests.compare import assert_rows_equal


def count_degrees(edges) -> Counter:
    return Counter(vertex for edge in edges for vertex in zip(ID_KINDS, edge))


def brute_force_k_core(
    edges: set[tuple[str, str]], degree_threshold: int
) -> list[tuple]:
    remaining, initial_degrees = edges, count_degrees(edges)
    while True:
        degrees = count_degrees(remaining)
        filtered = {
            edge
            for edge in remaining
            if all(degrees[v] > degree_threshold for v in zip(ID_KINDS, edge))
        }
        if filtered == remaining:
            return [(*v, degree, initial_degrees[v]) for v, degree in degrees.items()]
        remaining = filtered


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(300)]
    star = [(f"s{i}", "s") for i in range(300)]
    degenerate_edges = [("x", "x1"), ("x1", "x"), ("y", "y")]
    edges_df = spark.createDataFrame(
        chain + star + degenerate_edges, "id_1 string, id_2 string"
    )
    members = defaultdict(list)
    for vertex, component in connected_components(edges_df).collect():
        members[component].append(vertex[0])
    assert sorted("".join(prefixes) for prefixes in members.values()) == [
        "c" * 301,
        "s" * 301,
        "xx",
    ]


@pytest.mark.parametrize("fixture", ["sample_folder", "odd_folder"])
def test_k_core_matches_brute_force(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    interactions = brute_force.read(folder, "interactions").dropna()
    expected = brute_force_k_core(
        set(zip(interactions.user_id, interactions.business_id)), 4
    )
    assert expected
    assert_rows_equal(dense_interaction_core(spark, folder), expected)


@pytest.mark.parametrize("length, max_piece_edges", [(500, 10_000), (7, 8)])
def test_k_core_prunes_chain_and_keeps_cycle_in_few_iterations(
    spark, monkeypatch, length, max_piece_edges
):
    measure_spy = Mock(wraps=core.measure)
    monkeypatch.setattr(core, "measure", measure_spy)
    monkeypatch.setattr(core, "MAX_PIECE_EDGES", max_piece_edges)
    cycle = [(f"r{i}", f"r{(i + offset) % 3}") for i in range(3) for offset in (0, 1)]
    chain = [(f"c{i}", f"c{i + offset}") for i in range(length) for offset in (0, 1)]
    edges = {*cycle, *chain, ("r0", "c0")}
    edges_df = spark.createDataFrame(
        sorted(edges), "user_id string, business_id string"
    )
    expected = brute_force_k_core(edges, 1)
    assert len(expected) == 6
    assert_rows_equal(core.dense_core(edges_df, 1), expected)
    assert measure_spy.call_count <= 16
