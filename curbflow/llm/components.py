"""Connected components of a document graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.batches import Batches, map_batches
from curbflow.operators.graphs import connected_components

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node id.

    ``edges`` should be materialized, with columns ``src`` and ``dst``. Each task first contracts an evenly
    sized, bounded partition of them. With multiple partitions, the resulting star graphs are merged by
    distributed contraction.
    """
    num_partitions = max(1, -(-edges.count() // edges_per_task))
    partitioned_edges = edges.select("src", "dst").repartition(num_partitions)
    stars = map_batches(partitioned_edges, _contract_edges, "node long, component long")
    if num_partitions == 1:
        return stars
    components = connected_components(
        stars.select(F.col("node").alias("src"), F.col("component").alias("dst"))
    )
    return components.select("node", "component")


def _contract_edges(batches: Batches) -> Batches:
    """Run vectorized union-find: link each edge's larger root to the smaller and compress paths until converged."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(
        np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
