"""Tests for expanding search hits to full traces and traversing reply threads."""

import random

import pytest

from hoursift import Collection, Term, text
from hoursift.operators.follow import expand_to_groups, follow_replies
from tests.building import table
from tests.comparing import bag

HIT_QUERY = Term("text", "hit")


def make_linked_collection(spark, rows):
    return Collection(
        table(spark, "id long, text string, link long", rows), [text("text")]
    )


def traverse_breadth_first(rows):
    frontier = {key: key for key, content, _ in rows if content == "hit"}
    visited, depth = {}, 0
    while frontier:
        visited.update(
            {key: (key, hit_key, depth) for key, hit_key in frontier.items()}
        )
        children = [
            (frontier[parent], key)
            for key, _, parent in rows
            if parent in frontier and key not in visited
        ]
        frontier, depth = {
            key: hit_key for hit_key, key in sorted(children, reverse=True)
        }, depth + 1
    return visited.values()


def test_returns_each_matching_trace_once(spark, list_size):
    expected_rows = [
        (1, "hit", 7),
        (1, "hit", 7),
        (2, "hit", 7),
        (3, None, 7),
        (4, "hit", None),
    ]
    unmatched_rows = [(5, "miss", None), (6, "miss", 8)]
    result_df = expand_to_groups(
        make_linked_collection(spark, expected_rows + unmatched_rows), HIT_QUERY, "link"
    )
    assert bag(result_df) == bag((*row, row[1] == "hit") for row in expected_rows)


def tangle():
    """Build a graph with duplicate keys, multiple or missing parents, cycles and self-replies."""
    rng = random.Random(12)
    edges = [(rng.randrange(150), rng.randrange(160)) for _ in range(300)]
    return [
        (key, "hit" if rng.random() < 0.01 else None, parent) for key, parent in edges
    ]


def hub():
    """Build a graph where one node, several hops from a hit, has many parents and replies."""
    chain = [(0, "hit", None), *((key, "x", key - 1) for key in range(1, 6))]
    parents = [(key, "x", 5) for key in range(100, 300)]
    replies = [(key, "x", 7) for key in range(300, 500)]
    return chain + parents + [(7, "x", key) for key, _, _ in parents] + replies


THREADS = {
    "no hits": [(1, "x", None), (2, "x", 1)],
    "no replies": [(1, "hit", None)],
    "cycles": [
        (1, "hit", 3),
        (2, "x", 1),
        (3, "x", 2),
        (4, "x", 4),
        (5, "x", 6),
        (6, "x", 5),
    ],
    "long chain": [
        (key, "hit" if key in (0, 30) else "x", key - 1) for key in range(600)
    ],
    "tangle": tangle(),
    "hub": hub(),
}


@pytest.mark.parametrize("rows", THREADS.values(), ids=THREADS)
def test_follows_replies_at_any_depth(spark, rows):
    assert bag(
        follow_replies(make_linked_collection(spark, rows), HIT_QUERY, "id", "link")
    ) == bag(traverse_breadth_first(rows))
