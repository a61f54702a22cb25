"""Graph algorithms implemented as iterative joins.

Intermediate results are checkpointed to shared storage, which truncates lineage and limits
recomputation after an executor failure to a few iterations. Skew from high-degree nodes is handled
by aggregation or `skew_join`.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from shopwarden.functions.numbers import zero_if_null
from shopwarden.operators.joins import skew_join
from shopwarden.sources.scratch import cached, materialize_with_metrics, scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`'s representative.

    Uses randomized contraction: each iteration maps every node to the node with the lowest random
    priority known to be connected to it. Priorities are redrawn every iteration, so a constant
    fraction of nodes is expected to be eliminated, and even a long chain converges in a logarithmic
    number of iterations (Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    for iteration in count():
        mapping = scratch_table(_contract_graph(edges, iteration)).rows
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = skew_join(edges, mapping.toDF(endpoint, "_moved"), endpoint)
            edges = edges.withColumn(endpoint, col("_moved")).drop("_moved")
        cross_edges = edges.filter("a != b").select(least("a", "b"), greatest("a", "b"))
        edges, edge_count = scratch_table(cross_edges.toDF("a", "b").distinct())
        if not edge_count:
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, components.toDF("component", "_final"), "component", how="left"
        )
        components = joined.select(
            "node", coalesce("_final", "component").alias("component")
        )
    return components


def _contract_graph(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to the `component` it is contracted into in this iteration.

    Union-find runs within each Arrow batch, like a map-side combiner, so a node can be mapped
    beyond its direct neighbours.
    """

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            nodes = endpoints.dictionary
            indexes = endpoints.indices.to_numpy()
            priority = np.empty(len(nodes), np.int64)
            priority[indexes] = np.concatenate(
                [batch["a_priority"], batch["b_priority"]]
            )
            # Renumber nodes by priority so that the lowest index becomes the representative.
            by_priority = np.argsort(priority)
            a, b = np.argsort(by_priority)[indexes].reshape(2, -1)
            root = np.arange(len(nodes))
            # Link each edge's larger root to its smaller root, then apply path compression.
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            target = by_priority[root]
            yield pa.record_batch(
                [
                    nodes.take(by_priority),
                    nodes.take(target),
                    pa.array(priority[target]),
                ],
                names=["node", "component", "priority"],
            )

    node_type = edges.schema["a"].dataType.simpleString()
    priorities = [
        xxhash64(end, lit(iteration)).alias(f"{end}_priority") for end in ("a", "b")
    ]
    return (
        edges.select("a", "b", *priorities)
        .mapInArrow(
            union_find, f"node {node_type}, component {node_type}, priority bigint"
        )
        .groupBy("node")
        .agg(min_by("component", "priority").alias("component"))
    )


def multi_source_shortest_paths(
    memberships: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute shortest paths from all `sources` (`node`) at once.

    Nodes are one hop apart if they share a hub in `memberships` (`node`, `hub`). Traversing through
    the hub avoids a pairwise self-join of its members. Returns each reachable `node` with its
    distance in `hops` and its nearest `source`, breaking ties by lowest ID.

    In each iteration, nodes whose distance improved propagate it to their neighbours, and along
    chains by pointer jumping (2, 4, 8, ... hops, adding one jump length per iteration). A chain
    therefore takes a logarithmic number of iterations, and no graph takes more than one per hop.
    """
    hops = col("hops")
    route = struct("hops", "source")
    initial = sources.select("node", lit(0).alias("hops"), col("node").alias("source"))
    distances = frontier = scratch_table(initial.distinct()).rows
    jumps = chain_links = scratch_table(_build_chain_jumps(memberships))
    shortcuts, jump_length = [], 1
    while not frontier.isEmpty():
        by_hub = skew_join(memberships, frontier, "node").groupBy("hub")
        hub_distances = by_hub.agg(F.min(route).alias("route")).select("hub", "route.*")
        neighbours = skew_join(memberships, hub_distances, "hub")
        updates = neighbours.select("node", (hops + 1).alias("hops"), "source")
        # Jumps on a cycle can double indefinitely, so cap them at the total length of all chains.
        if jumps.size and jump_length < chain_links.size:
            jumps = scratch_table(_double_jumps(jumps.rows))
            jump_length = 2 * jump_length
            shortcuts.append(
                jumps.rows.select("node", "end", lit(jump_length).alias("length"))
            )
        if shortcuts:
            frontier_jumps = _union(shortcuts).join(frontier, "node")
            updates = updates.union(
                frontier_jumps.select("end", hops + col("length"), "source")
            )

        current = distances.select("node", "hops", "source", lit(False).alias("is_new"))
        best = F.min(struct("hops", "source", "is_new")).alias("least")
        merged = (
            current.union(updates.withColumn("is_new", lit(True)))
            .groupBy("node")
            .agg(best)
        )
        distances = scratch_table(merged.select("node", "least.*")).rows
        frontier = distances.filter("is_new").drop("is_new")
    return distances.drop("is_new")


def _build_chain_jumps(memberships: DataFrame) -> DataFrame:
    """Build one-hop jumps from `node` via `first` to `end`; `onward` is the next node, if unique.

    Only hubs with exactly two members are used, ignoring members that belong to no other hub.
    """
    multi_hub_nodes = (
        memberships.groupBy("node").count().filter("count > 1").select("node")
    )
    pairs = (
        skew_join(memberships, multi_hub_nodes, "node", how="left_semi")
        .groupBy("hub")
        .agg(
            F.min("node").alias("a"),
            F.max("node").alias("b"),
            F.count("*").alias("members"),
        )
        .filter("members = 2")
    )
    links = pairs.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "end")
    ).distinct()
    degrees = links.groupBy("end").agg(
        F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("links")
    )
    next_hop = (
        when(col("node") == col("a"), col("b")).otherwise(col("a")).alias("onward")
    )
    joined = skew_join(links, degrees.filter("links = 2"), "end", how="left")
    return joined.select("node", col("end").alias("first"), "end", next_hop)


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Double each jump's length by joining it to the jump that continues from its end."""
    next_jumps = jumps.toDF("end", "onward", "far_end", "far_onward")
    joined = jumps.join(next_jumps, ["end", "onward"])
    return joined.select("node", "first", "far_end", "far_onward").toDF(*jumps.columns)


def page_rank(nodes: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank from each `node`'s `targets`, ignoring self-links and unknown targets.

    Returns `node`, `links_out`, `links_in` and `score`. Dangling nodes distribute their score
    evenly across all nodes, so each score is a uniform base plus contributions from incoming links.
    The links are partitioned once and cached; each iteration shuffles only summed contributions.
    """
    edges = nodes.select("node", explode(array_distinct("targets")).alias("target"))
    links = skew_join(
        edges.filter("target != node"), nodes.select("node").toDF("target"), "target"
    )
    endpoints = links.select(
        "target", posexplode(array("node", "target")).alias("incoming", "node")
    )
    graph, metrics = materialize_with_metrics(
        endpoints.unionByName(nodes.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            collect_list(when(col("incoming") == 0, col("target"))).alias("targets"),
            count_if(col("incoming") == 1).alias("links_in"),
        )
        .withColumn("links_out", size("targets"))
    )
    node_count = max(metrics["rows"], 1)

    base_score = 1 / node_count
    contribs = graph.select("node", lit(0.0).alias("received")).limit(0)
    adjacency = graph.filter("links_out > 0").repartition(
        graph.rdd.getNumPartitions() or 1, "node"
    )
    with cached(adjacency):
        for _ in range(iterations):
            link_contrib = (
                damping * (base_score + zero_if_null("received")) / col("links_out")
            )
            contribs, metrics = materialize_with_metrics(
                adjacency.join(contribs, "node", "left")
                .select(explode("targets").alias("node"), link_contrib.alias("share"))
                .groupBy("node")
                .agg(F.sum("share").alias("received")),
                passed_on=zero_if_null(F.sum("received")),
            )
            base_score = (1 - metrics["passed_on"]) / node_count
    score = (base_score + zero_if_null("received")).alias("score")
    return graph.join(contribs, "node", "left").select(
        "node", "links_out", "links_in", score
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
