"""Compute connected components of an edge list using star contraction and pointer jumping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.relational import join_lookup

CHUNK_LINKS = 1 << 20
_EDGE_SCHEMA = "node long, parent long"


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Replace `edges` with one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = nodes != nodes[roots]
    return pa.record_batch(
        [nodes[is_child], nodes[roots[is_child]]], names=["node", "parent"]
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges into star graphs, carrying the last node's new edge over to the next chunk."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.column_stack([batch["node"], batch["parent"]]))
        edge_count += len(batch)
        if edge_count >= CHUNK_LINKS:
            edges = np.concatenate(buffer)
            star_edges = _to_star_edges(edges)
            is_last_node = star_edges["node"].to_numpy() == edges[-1, 0]
            yield star_edges.filter(~is_last_node)
            buffer = [np.column_stack(star_edges.filter(is_last_node).columns)]
            edge_count = 0
    if buffer:
        yield _to_star_edges(np.concatenate(buffer))


def _has_converged(forest_df: DataFrame) -> bool:
    """Check whether every node has at most one parent and every parent is a root."""
    roles_df = forest_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, is_child, is_parent)"
    )
    role_counts_df = roles_df.groupBy("id").agg(
        (F.sum("is_child") + F.max("is_parent")).alias("duties")
    )
    return role_counts_df.filter("duties > 1").count() == 0


def component_roots(
    edges_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each non-root `node` with its component's root (the smallest node) as `parent`.

    `edges_df` has two ID columns. Each iteration merges every node's parents and then points nodes to
    their grandparents, halving long chains. Edges are partitioned by their larger endpoint, which has at
    most one edge per chunk. The many edges that share a root are only colocated in a join, where Spark
    can split skewed partitions. `materialize` truncates lineage.
    """
    edges_df = edges_df.toDF("node", "parent")
    while True:
        partitioned_df = (
            edges_df.mapInArrow(_contract_edges, _EDGE_SCHEMA)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        forest_df = materialize(
            partitioned_df.mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
        if _has_converged(forest_df):
            return forest_df
        grandparents_df = forest_df.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        joined_df = join_lookup(forest_df, grandparents_df, ["parent"], "left")
        edges_df = joined_df.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
