"""Distributed connected components for graphs with one node per document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from spokehouse.llm.tasks import map_partitions, salted_join, store

EDGE_SCHEMA = "node BIGINT, parent BIGINT"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root (smallest node), given edges from ``node`` to a smaller ``parent``.

    Roots have no output row. Each iteration contracts the edges within each batch and then points every
    node at its grandparent (pointer jumping), so the iteration count is logarithmic in the longest path.
    """
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = store(map_partitions(sorted_edges, _contract_partition, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = (
            salted_join(edges, grandparents, ["parent"], "node", "left")
            .select("node", coalesce("grandparent", "parent").alias("parent"))
            .distinct()
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    is_unresolved = bool_or("has_parent") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # The last node of a batch may have more edges in the next batch, so carry its contracted edge over.
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = _contract_to_stars(
            np.hstack(
                [carryover, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
            )
        )
        yield pa.record_batch(list(edges[:, :-1]), ["node", "parent"])
        carryover = edges[:, -1:]
    yield pa.record_batch(list(carryover), ["node", "parent"])


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its component, sorted by node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
