"""Tests for iterative algorithms against known results and closed-form solutions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from farehouse.analytics.queries import city_flow_rank, driver_adjusted_completion
from farehouse.operators import graphs
from farehouse.operators.graphs import connected_components, find_roots, page_rank
from farehouse.plans.sql import TRIPS
from tests.compare import assert_rows, collect_rows, run_sql
from tests.made_up import make_df


def solve_page_rank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[nodes.index(source), nodes.index(target)] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_vector
            ),
        )
    )


def test_find_roots_resolves_long_chain(spark):
    forest = [(node, max(node - 1, 0)) for node in range(200)] + [(500, 500)]
    roots_df = find_roots(make_df(spark, "node int, parent int", forest))
    assert_rows(roots_df, [(node, 0) for node in range(200)] + [(500, 500)])


def test_connected_components_on_shuffled_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert_rows(
        components_df,
        [(node, node // 100 * 100) for node in [*path, *range(100, 200), 300]],
    )


def test_page_rank_converges_on_periodic_graph(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_LANE", 1)
    edges = [("a", "b", 5), ("b", "a", 1), ("c", "a", 2), ("c", "dead end", 1)]
    ranks_df = page_rank(
        make_df(spark, "source string, target string, weight bigint", edges)
    )
    assert dict(collect_rows(ranks_df.select("node", "score"))) == pytest.approx(
        solve_page_rank(edges), abs=1e-10
    )


def test_city_flow_rank_matches_closed_form_solution(large_scale, awkward_extract):
    edges = run_sql(
        awkward_extract,
        f"""WITH {TRIPS} SELECT pickup_city, drop_city, 1 FROM trips
        WHERE trip_status = 'COMPLETED' AND trip_id IS NOT NULL AND pickup_city <> drop_city""",
    )
    sources, targets, _ = zip(*edges)
    expected = {
        city: [
            sources.count(city),
            targets.count(city),
            pytest.approx(score, abs=1e-10),
        ]
        for city, score in solve_page_rank(edges).items()
    }
    assert {
        city: metrics
        for city, *metrics in collect_rows(city_flow_rank(large_scale, awkward_extract))
    } == expected


def test_adjusted_completion_matches_ridge_regression(large_scale, awkward_extract):
    trips = run_sql(
        awkward_extract,
        f"""WITH {TRIPS} SELECT rider_id, driver_id, (trip_status = 'COMPLETED')::INT FROM trips
        WHERE trip_status IN ('COMPLETED', 'CANCELLED')
            AND trip_id IS NOT NULL AND rider_id IS NOT NULL AND driver_id IS NOT NULL""",
    )
    rider_ids, driver_ids, completed = map(np.array, zip(*trips))
    design_matrix = np.hstack(
        [ids[:, None] == np.unique(ids) for ids in (driver_ids, rider_ids)]
    ).astype(float)
    regularized_gram = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        regularized_gram, design_matrix.T @ (completed - completed.mean())
    )
    expected = {}
    for driver_id, effect in zip(np.unique(driver_ids), effects):
        driver_outcomes = completed[driver_ids == driver_id]
        expected[driver_id] = pytest.approx(
            [len(driver_outcomes), driver_outcomes.mean(), completed.mean() + effect],
            abs=1e-8,
        )
    actual = collect_rows(driver_adjusted_completion(large_scale, awkward_extract))
    assert {driver_id: metrics for driver_id, *metrics in actual} == expected
