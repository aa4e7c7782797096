"""Connected components and shortest paths for graphs with both high-degree nodes and long chains."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from txnrisk.operators.batches import iter_chunks, iter_complete_groups
from txnrisk.operators.joins import skew_join, union_all
from txnrisk.operators.sizing import max_group_rows
from txnrisk.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)`, both longs, with a representative node of its `component`.

    Each iteration merges the nodes that are connected within a task's own edges, then contracts the graph. Every node
    at least merges with the neighbour that has the lowest random priority (`ticket`), so even a chain shrinks by a
    constant factor per iteration. Rows are partially aggregated before grouping by node, so hubs need no skew handling.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    mappings = [_merge_neighbours(edges, seed=0)]
    while not (
        edges := materialize(_contract_edges(edges, mappings[-1]), "edges")
    ).isEmpty():
        mappings.append(_merge_neighbours(edges, seed=len(mappings)))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "_final")
        labels = skew_join(mapping, final_labels, "component", "left").select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels


def connected_components_from_links(links: DataFrame) -> DataFrame:
    """Run `connected_components` on the nodes that share a `via` in the `(node, via)` links, omitting isolated nodes.

    Each node gets an edge to the lowest node of its `via`, which connects them all without enumerating every pair.
    """
    via_bounds = links.groupBy("via").agg(
        F.min("node").alias("b"), F.max("node").alias("_highest")
    )
    star_edges = skew_join(
        links, via_bounds.filter("b != _highest"), "via"
    ).withColumnRenamed("node", "a")
    return connected_components(star_edges.filter("a != b"))


def nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """For each `node` reachable from `sources`, return the minimum `hops` and the lowest `source` at that distance.

    Nodes that share a `via` in the distinct `(node, via)` links are one hop apart. Components that fit in one task are
    searched to full depth with a local BFS. Larger ones are expanded one hop per join, doubling the number of hops each
    round, until the unvisited subgraph splits into components that fit.
    """
    links = materialize(links, "links")
    frontier = materialize(
        sources.select("node", lit(0).alias("hops"), col("node").alias("source")),
        "frontier",
    )
    results = [frontier]
    hops_per_round = 2
    while True:
        component_links = _links_with_components(links)
        results.append(_bfs_per_component(component_links.filter("fits"), frontier))
        links = component_links.filter("NOT fits").select("node", "via")
        if links.isEmpty():
            return union_all(results)
        for _ in range(hops_per_round):
            frontier, links = _expand_frontier(frontier, links)
            if frontier.isEmpty():
                return union_all(results)
            results.append(frontier)
        hops_per_round *= 2


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    prioritized_edges = edges.select(
        "a", "b", *(xxhash64(lit(seed), end).alias(f"{end}_ticket") for end in "ab")
    )
    label_partition = partial(
        _local_components, chunk_rows=max_group_rows(edges.sparkSession)
    )
    local_labels = prioritized_edges.mapInArrow(
        label_partition, "node bigint, component bigint, ticket bigint"
    )
    return materialize(
        local_labels.groupBy("node").agg(
            min_by("component", "ticket").alias("component")
        ),
        "merges",
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = (
        edges.join(mapping.toDF("a", "_a"), "a")
        .join(mapping.toDF("b", "_b"), "b")
        .filter("_a != _b")
    )
    return relabelled.select(
        least("_a", "_b").alias("a"), greatest("_a", "_b").alias("b")
    ).distinct()


def _local_components(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges, labelling each node with the connected node that has the lowest `ticket`."""
    for edges in iter_chunks(batches, chunk_rows):
        endpoints, endpoint_priorities = (
            np.concatenate(
                [edges[f"a{suffix}"].to_numpy(), edges[f"b{suffix}"].to_numpy()]
            )
            for suffix in ("", "_ticket")
        )
        nodes, first_index, codes = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        priority_order = np.argsort(endpoint_priorities[first_index])
        nodes = nodes[priority_order]
        priorities = endpoint_priorities[first_index][priority_order]
        a, b = np.argsort(priority_order)[codes].reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes, "component": nodes[root], "ticket": priorities[root]}
        )


def _links_with_components(links: DataFrame) -> DataFrame:
    """Return the links of non-isolated nodes, with their `component` and whether it `fits` in one task."""
    labelled_links = links.join(connected_components_from_links(links), "node")
    component_fits = labelled_links.groupBy("component").agg(
        (count("*") <= max_group_rows(links.sparkSession)).alias("fits")
    )
    return materialize(skew_join(labelled_links, component_fits, "component"), "pieces")


def _expand_frontier(
    frontier: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Advance the BFS by one hop, returning the next frontier and the links that can still reach unvisited nodes."""
    min_aggs = [F.min("hops").alias("hops"), F.min("source").alias("source")]
    reached_vias = links.join(frontier, "node").groupBy("via").agg(*min_aggs)
    remaining_links = materialize(
        skew_join(
            links.join(frontier, "node", "left_anti"), reached_vias, "via", "left"
        ),
        "links",
    )
    next_frontier = (
        remaining_links.filter("source IS NOT NULL")
        .groupBy("node")
        .agg(*min_aggs)
        .withColumn("hops", col("hops") + 1)
    )
    return next_frontier, remaining_links.filter("source IS NULL").select("node", "via")


def _bfs_per_component(links: DataFrame, frontier: DataFrame) -> DataFrame:
    seeded_links = links.select("component", "node", "via").join(
        frontier, "node", "left"
    )
    partitioned_links = seeded_links.repartition("component").sortWithinPartitions(
        "component"
    )
    return partitioned_links.mapInArrow(
        _bfs_batches, "node bigint, hops int, source bigint"
    )


def _bfs_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a multi-source BFS over whole components. Frontier nodes have a non-null `source` and all have equal `hops`."""
    for links in iter_complete_groups(batches, ["component"]):
        seeds = links.select(["node", "hops", "source"]).drop_null()
        if not seeds.num_rows:
            continue
        # Nodes and vias share one index space, nodes first; one hop is two steps in this bipartite graph.
        nodes, node_index = np.unique(links["node"].to_numpy(), return_inverse=True)
        via_index = links[
            "via"
        ].combine_chunks().dictionary_encode().indices.to_numpy() + len(nodes)
        edge_src = np.concatenate([node_index, via_index])
        edge_dst = np.concatenate([via_index, node_index])
        edge_dst = edge_dst[np.argsort(edge_src, kind="stable")]
        degree = np.bincount(edge_src)
        edge_offsets = np.cumsum(degree) - degree

        depth = np.full(len(degree), -1)
        source = np.full(len(degree), np.iinfo(np.int64).max)
        frontier, seed_rows = np.unique(
            np.searchsorted(nodes, seeds["node"].to_numpy()), return_index=True
        )
        depth[frontier], source[frontier] = 0, seeds["source"].to_numpy()[seed_rows]
        while len(frontier):
            counts = degree[frontier]
            src = np.repeat(frontier, counts)
            dst = edge_dst[
                edge_offsets[src]
                + np.arange(len(src))
                - np.repeat(np.cumsum(counts) - counts, counts)
            ]
            is_unvisited = depth[dst] < 0
            np.minimum.at(source, dst[is_unvisited], source[src[is_unvisited]])
            depth[dst[is_unvisited]] = depth[frontier[0]] + 1
            frontier = np.unique(dst[is_unvisited])

        reached = np.flatnonzero(depth[: len(nodes)] > 0)
        hops = (depth[reached] // 2 + seeds["hops"][0].as_py()).astype(np.int32)
        yield pa.record_batch(
            {"node": nodes[reached], "hops": hops, "source": source[reached]}
        )
