import random
from collections import Counter

import pytest
from pyspark.sql.functions import collect_list, sort_array

from shopwarden.operators.graphs import (
    connected_components,
    multi_source_shortest_paths,
)
from shopwarden.plans.catalog import recommendation_rank
from tests.support import assert_same_rows, read_records, settings


def reference_graph_search(memberships, sources):
    visited, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        visited |= {node: (hops, source) for node, source in frontier.items()}
        candidates = [
            (frontier[node], neighbor)
            for node, hub in memberships
            for neighbor, neighbor_hub in memberships
            if node in frontier and hub == neighbor_hub and neighbor not in visited
        ]
        frontier, hops = {
            node: src for src, node in sorted(candidates, reverse=True)
        }, hops + 1
    return [(node, *distance) for node, distance in visited.items()]


def make_chain_graph(nodes):
    return [
        (node, f"link {dst}")
        for src, dst in zip(nodes, nodes[1:])
        for node in (src, dst)
    ]


def test_connected_components_of_chain_and_star_with_small_arrow_batches(
    spark, as_if_large
):
    nodes = random.Random(1).sample(range(1000), 200)
    edges = [
        *zip(nodes, nodes[1:]),
        *((2000, spoke) for spoke in range(2001, 2100)),
        (3000, 3000),
    ]
    random.Random(2).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    sorted_nodes = sort_array(collect_list("node"))
    members = components.groupBy("component").agg(sorted_nodes.alias("nodes"))
    assert_same_rows(
        members.select("nodes"), zip([sorted(nodes), list(range(2000, 2100)), [3000]])
    )


def test_shortest_paths_match_bfs_on_random_graphs_chains_and_cycles(
    spark, as_if_large
):
    rng = random.Random(1)
    random_graph = {(rng.randrange(60), f"hub {rng.randrange(40)}") for _ in range(110)}
    chains = (
        make_chain_graph(range(100, 118))
        + make_chain_graph(range(200, 211))
        + make_chain_graph(range(300, 304))
    )
    cycles = make_chain_graph([*range(400, 413), 400]) + make_chain_graph(
        [*range(500, 505), 500]
    )
    branches = [(600, "link 105"), (117, "hub 7"), (207, "hub 8")]
    memberships = sorted(random_graph) + chains + cycles + branches
    sources = [3, 40, 100, 200, 210, 400, 999]
    distances = multi_source_shortest_paths(
        spark.createDataFrame(memberships, "node int, hub string"),
        spark.createDataFrame(zip(sources), "node int"),
    )
    assert_same_rows(distances, reference_graph_search(memberships, sources))


def test_shortest_paths_on_long_chain_avoid_one_iteration_per_hop(spark):
    memberships = spark.createDataFrame(
        make_chain_graph(range(3000)), "node int, hub string"
    )
    distances = multi_source_shortest_paths(
        memberships, spark.createDataFrame([(0,)], "node int")
    )
    assert_same_rows(distances, [(node, node, 0) for node in range(3000)])


def test_recommendation_rank_matches_reference_power_iteration(spark, shop):
    crawls = read_records(shop, "product_catalog")
    crawls.sort(key=lambda row: (row["ts"] is not None, row["ts"], row["id"]))
    catalog = {
        row["product_id"]: set(row["recommendations_product_id"] or ())
        for row in crawls
    }
    catalog.pop(None, None)
    links = {
        product: targets & catalog.keys() - {product}
        for product, targets in catalog.items()
    }
    scores = {product: 1 / len(links) for product in links}
    for _ in range(20):
        contributions = Counter()
        for product, targets in links.items():
            for target in targets or links:
                contributions[target] += scores[product] / len(targets or links)
        scores = {
            product: 0.15 / len(links) + 0.85 * contributions[product]
            for product in links
        }
    in_degrees = Counter(target for targets in links.values() for target in targets)

    ranked = recommendation_rank(spark, shop).collect()

    assert {row.product_id: row.score for row in ranked} == pytest.approx(
        scores, rel=1e-11
    )
    degrees = [(product, len(links[product]), in_degrees[product]) for product in links]
    assert sorted(row[:3] for row in ranked) == sorted(degrees)
