"""Check root finding, connected components and random walks against brute-force results."""

from __future__ import annotations

import random
from collections import Counter

from cartwheel.operators.graphs import connected_components, find_roots
from cartwheel.operators.walks import compute_absorption_probabilities
from cartwheel.plans.operations.jobs import status_outcome_probabilities
from tests.support import assert_rows_equal, create_df, collect_sorted_rows, run_sql


def test_find_roots_handles_long_chains_stars_and_cycles(spark):
    parents = {n: n - 1 for n in range(1, 300)} | {0: None}
    parents |= {n: 150 for n in range(300, 400)}
    parents |= {400: 400, 401: 400, 402: 403, 403: 404, 404: 402, 405: 9999, 406: 405}
    parents |= {n: n + 1 for n in range(500, 540)} | {540: 402}

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(create_df(spark, "node long, parent long", parents.items()))
    assert_rows_equal(
        roots_df, [(node, *find_root_and_depth(node)) for node in parents]
    )


def test_connected_components_handles_shuffled_chain_and_star(spark):
    chain = random.Random(5).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((leaf, 300) for leaf in range(200, 230)),
        (7, 7),
        (400, 400),
    ]
    expected = [(node, 0) for node in range(1, 120)] + [
        (node, 200) for node in [*range(201, 230), 300]
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a long, b long", edges + edges)),
        expected,
    )


def compute_expected_walk_stats(transitions, goal_state):
    outgoing_counts = Counter()
    for origin, _, count in transitions:
        outgoing_counts[origin] += count
    probabilities, expected_steps = Counter({goal_state: 1.0}), Counter()
    for _ in range(3000):
        new_probabilities = Counter({goal_state: 1.0})
        new_expected_steps = Counter()
        for origin, target, count in transitions:
            new_probabilities[origin] += (
                count / outgoing_counts[origin] * probabilities[target]
            )
            new_expected_steps[origin] += (
                count / outgoing_counts[origin] * (1 + expected_steps[target])
            )
        probabilities, expected_steps = new_probabilities, new_expected_steps
    return [
        (origin, count, probabilities[origin], expected_steps[origin])
        for origin, count in outgoing_counts.items()
    ]


def test_absorption_probabilities_match_brute_force(spark):
    transitions = [
        ("a", "a", 500),
        ("a", "b", 3),
        ("a", "trap", 1),
        ("b", "goal", 999),
        ("b", "a", 1),
        ("trap", None, 2),
    ]
    outcomes_df = compute_absorption_probabilities(
        create_df(spark, "origin string, target string, count long", transitions),
        "goal",
    )
    assert_rows_equal(outcomes_df, compute_expected_walk_stats(transitions, "goal"))
    assert outcomes_df.filter("origin = 'trap'").first().probability == 0


def test_absorption_handles_cycles_with_low_exit_probability(spark):
    transitions = [
        ("a", "b", 1000),
        ("b", "a", 1000),
        ("b", "goal", 1),
        ("c", "d", 1000),
        ("d", "c", 1000),
        ("d", None, 1),
    ]
    outcomes_df = compute_absorption_probabilities(
        create_df(spark, "origin string, target string, count long", transitions),
        "goal",
    )
    expected = [
        ("a", 1000, 1.0, 2002.0),
        ("b", 1001, 1.0, 2001.0),
        ("c", 1000, 0.0, 2002.0),
        ("d", 1001, 0.0, 2001.0),
    ]
    assert_rows_equal(outcomes_df, expected)
    assert_rows_equal(
        outcomes_df.filter("probability = 0").select("origin"), [("c",), ("d",)]
    )


def test_status_outcomes_use_transitions_up_to_first_delivery(
    strained_spark, messy_dir, empty_dir
):
    transitions_sql = """
        SELECT status, next_status, count(*) FROM {request_steps} s
        WHERE NOT EXISTS (
            FROM {request_steps} d WHERE d.request_id = s.request_id AND d.status = 'Completed' AND d.number <= s.number
        )
        GROUP BY ALL
    """
    expected = compute_expected_walk_stats(
        collect_sorted_rows(run_sql(messy_dir, transitions_sql)), "Completed"
    )
    assert_rows_equal(status_outcome_probabilities(strained_spark, messy_dir), expected)
    assert_rows_equal(status_outcome_probabilities(strained_spark, empty_dir), [])
