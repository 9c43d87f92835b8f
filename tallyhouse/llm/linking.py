"""Connected components for graphs that consist of many small, dense clusters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.tasks import store
from tallyhouse.operators.components import connected_components

EDGES_PER_TASK = 500_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` in `edges` with its `component`, the smallest node id reachable from it.

    `edges` has two long columns. Each task first contracts its own edges into star graphs, so the
    distributed algorithm converges in few iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.array([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= links_per_task:
                yield _contract_to_stars(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.hstack(buffer))

    edges = store(edges)
    coalesced = edges.coalesce(max(math.ceil(edges.count() / links_per_task), 1))
    non_roots = connected_components(
        coalesced.mapInArrow(contract_partition, "node long, centre long")
    )
    return non_roots.union(
        non_roots.select(col("component").alias("node"), "component").distinct()
    )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Connect every node directly to the smallest node in its component."""
    nodes, (src, dst) = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        lower, higher = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.record_batch({"node": nodes, "centre": nodes[roots]})
