"""Tests for chain traversal and connected components against pure Python reference results."""

import random

import pytest

from changeflow.operators import graphs, transactions
from changeflow.plans.site import USERS, JobContext
from tests.compare import assert_matches_sql, collect_sorted


def follow_pointers(pointers, node):
    path = [node]
    while pointers[path[-1]] in pointers:
        if pointers[path[-1]] in path:
            return "loop", None, None
        path.append(pointers[path[-1]])
    return (
        "ended" if pointers[path[-1]] is None else "dangling",
        path[-1],
        len(path) - 1,
    )


@pytest.mark.parametrize("few_walks", [0, 20_000], ids=["salted", "several hops"])
def test_classifies_terminated_dangling_and_cyclic_chains(
    spark, monkeypatch, few_walks
):
    monkeypatch.setattr(graphs, "_FEW_WALKS", few_walks)
    rng = random.Random(0)
    pointers = {
        **{node: node + 1 for node in range(150)},
        150: None,
        **{node: 200 + (node + 1) % 37 for node in range(200, 260)},
        **{node: 150 for node in range(300, 500)},
        **{node: rng.randrange(500, 610) for node in range(500, 600)},
        700: 700,
    }
    edges = spark.createDataFrame(
        [(node, dst, node) for node, dst in pointers.items()],
        "node long, next long, label long",
    )
    actual = collect_sorted(
        graphs.follow_chains(edges), "node", "outcome", "end", "steps"
    )
    assert actual == [
        (node, *follow_pointers(pointers, node)) for node in sorted(pointers)
    ]


def test_components_are_labelled_by_minimum_node_id(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-200, 200), 400)
    groups = [nodes[:120], nodes[120:122], nodes[122:300], nodes[300:]]
    edges = [pair for group in groups[:2] for pair in zip(group, group[1:])]
    edges += [(node, max(groups[2])) for node in groups[2]]
    edges += [
        (node, rng.choice(groups[3][: n + 1])) for n, node in enumerate(groups[3][1:])
    ]
    labels = graphs.connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert collect_sorted(labels) == sorted(
        (node, min(group)) for group in groups for node in group
    )


@pytest.mark.parametrize("max_task_changes", [0, 28])
def test_apply_groups_match_sql_for_large_log_files(spark, odd_dir, max_task_changes):
    changes = JobContext(spark, odd_dir).user_changes()
    groups = transactions.compute_apply_groups(changes, USERS.key, max_task_changes)
    assert_matches_sql(groups, "transaction_apply_groups", odd_dir)
