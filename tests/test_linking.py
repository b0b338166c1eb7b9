"""Tests for connected components against a brute-force reference, and for the record linkage built on them."""

import random
from collections import defaultdict

from pyspark.sql.types import LongType

from curate.operators.linking import (
    connected_components,
    find_linked_groups,
    find_unnormalized_keys,
)
from curate.schema import build_schema
from curate.sources.local import create_local_df
from tests.support import collect_multiset, delta, make_df, valid_deltas


def brute_force_components(edges: list[tuple[int, int]]) -> set[frozenset]:
    components: list[set[int]] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return {frozenset(component) for component in components if len(component) > 1}


def test_connected_components_match_brute_force_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1000, leaf) for leaf in range(1001, 2500)]
    random_edges = [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (5000, 5000)]

    nodes_by_component = defaultdict(set)
    edges_df = create_local_df(
        spark, edges, build_schema(one=LongType(), other=LongType())
    )
    for row in connected_components(edges_df).collect():
        nodes_by_component[row.component].add(row.node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        edges
    )


def test_name_change_links_keys_transitively(spark):
    people = [
        ("C", "Al"),
        ("B", "Al"),
        ("B", "Bo"),
        ("A", "Bo"),
        ("D", "bo"),
        (" ", "Al"),
        ("E", " "),
        ("F", " "),
    ]
    groups_df = find_linked_groups(
        make_df(spark, [delta(key, name=name) for key, name in people])
    )
    assert set(collect_multiset(groups_df)) == {
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
    }


def test_thousands_of_keys_with_one_identity_form_one_group(spark):
    assert collect_multiset(
        find_linked_groups(make_df(spark, valid_deltas(5000))),
        "group_key",
        "group_size",
    ) == {("K0", 5000): 5000}


def test_unnormalized_key_hides_update_when_normalized_key_has_null_timestamp(spark):
    rows = [
        delta("A", None),
        delta("a"),
        delta("B"),
        delta("b", None),
        delta("C", None),
        delta("c", None),
        delta("d"),
    ]
    hides_update_by_key = dict(
        collect_multiset(
            find_unnormalized_keys(make_df(spark, rows)), "party_key", "hides_update"
        ).keys()
    )
    assert hides_update_by_key == {"a": True, "b": False, "c": False, "d": False}
