"""Tests for connected components, PageRank and co-downloads against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from edgetally.operators.baskets import co_downloads
from edgetally.operators.clients import address_groups
from edgetally.operators.graphs import connected_components, page_rank
from tests.support import (
    bundler_agent,
    make_df,
    make_log_table,
    make_request,
    collect_rows,
)

EDGE_SCHEMA = "a string, b string, weight bigint"


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_pagerank(edges):
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        *((rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)),
        (2000, 2000),
    ]
    actual = collect_rows(
        connected_components(make_df(spark, "a int, b int", edges * 2))
    )
    assert actual == sorted(
        pair for pair in reference_components(edges).items() if pair[0] != pair[1]
    )


def test_addresses_are_grouped_by_shared_bundler_run(spark):
    run_ip_pairs = [
        (1, "192.0.2.9"),
        (1, "2001:db8::1"),
        (2, "2001:DB8:0::01"),
        (2, "192.0.2.10"),
        (2, None),
        (3, None),
        (3, "192.0.2.1"),
        (3, "not an address"),
    ]
    logs = [
        make_request(user_agent=bundler_agent(run=run_id), client_ip=ip)
        for run_id, ip in run_ip_pairs
    ]
    logs.append(make_request(user_agent=None, client_ip="192.0.2.77"))
    assert collect_rows(address_groups(make_log_table(spark, logs * 2))) == [
        ("192.0.2.1", "192.0.2.1", 1),
        ("192.0.2.10", "192.0.2.10", 3),
        ("192.0.2.9", "192.0.2.10", 3),
        ("2001:0db8:0000:0000:0000:0000:0000:0001", "192.0.2.10", 3),
    ]


def test_page_rank_is_within_one_percent_of_exact_solution(spark):
    rng = random.Random(2)
    random_edges = rng.sample(list(combinations(range(30), 2)), 80)
    edges = [
        *((f"n{a}", f"n{b}", rng.choice([2, 3, 5000])) for a, b in random_edges),
        *(("hub", f"leaf{i}", 2) for i in range(60)),
        *((f"path{i}", f"path{i + 1}", 2**i) for i in range(12)),
        ("", "alone with the empty name", 2),
    ]
    ranks = collect_rows(page_rank(make_df(spark, EDGE_SCHEMA, edges)))
    assert {node: score for node, _, score in ranks} == pytest.approx(
        reference_pagerank(edges), rel=0.01
    )
    assert sum(score for *_, score in ranks) == pytest.approx(1)
    assert {node: degree for node, degree, _ in ranks} == Counter(
        node for edge in edges for node in edge[:2]
    )


def test_page_rank_of_empty_graph_is_empty(spark):
    assert collect_rows(page_rank(make_df(spark, EDGE_SCHEMA, []))) == []


def test_co_downloads_are_exact_for_baskets_of_any_size(spark, either_join):
    rng = random.Random(3)
    gems = ["", "Z", "é", *(f"gem{i}" for i in range(60))]
    baskets = [gems, gems[:40], gems[:40], *([gems[50:55]] * 9)]
    baskets += [rng.sample(gems, rng.randint(1, 9)) for _ in range(80)]
    rows = [
        (gem, bundler_agent(run=run_id))
        for run_id, basket in enumerate(baskets)
        for gem in basket
    ]
    rows += [*rows[::3], ("gem1", None), ("gem1", "curl/8"), ("gem2", "curl/8")]

    gem_counts = Counter(gem for basket in baskets for gem in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            pair_count,
            gem_counts[a],
            gem_counts[b],
            pair_count * len(baskets) / (gem_counts[a] * gem_counts[b]),
        )
        for (a, b), pair_count in sorted(pair_counts.items())
        if pair_count >= 2
    ]
    downloads_df = make_df(spark, "gem string, user_agent string", rows)
    assert collect_rows(co_downloads(downloads_df, tile_width=6)) == expected


def test_co_downloads_avoid_pair_explosion_for_full_registry_mirror(spark):
    mirror_rows = [(f"gem{i}", bundler_agent(run=0)) for i in range(100_000)]
    small_basket_rows = [(gem, bundler_agent(run=1)) for gem in ("gem1", "gem2")]
    pairs_df = co_downloads(
        make_df(spark, "gem string, user_agent string", mirror_rows + small_basket_rows)
    )
    assert collect_rows(pairs_df, "gem_a", "gem_b", "together") == [("gem1", "gem2", 2)]
