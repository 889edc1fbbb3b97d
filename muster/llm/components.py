"""Connected components of an edge list with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from muster.llm.minhash import splitmix64
from muster.operators.components import connected_components

EDGES_PER_BATCH = 1_000_000


def label_components(
    edges_df: DataFrame, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``. Edges join distinct nodes ``a`` and ``b``.

    The graph is contracted iteratively. Each task finds the local components of its partition in bounded batches, and
    every node merges into the lowest-ranked node it reaches in any batch. An iteration can therefore cover multiple
    hops, and the edges of a high-degree node are never grouped. The first iteration uses the existing partitioning.
    Later ones coalesce the remaining edges into fewer partitions, since a task with few edges can contract little.
    """

    def contract(remaining_df: DataFrame, iteration: int) -> DataFrame:
        def find_local_components(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for edge_batch in _rebatch(batches, batch_size):
                yield _find_representatives(
                    edge_batch["a"].to_numpy(),
                    edge_batch["b"].to_numpy(),
                    seed=iteration,
                )

        if iteration:
            remaining_df = remaining_df.coalesce(1 + remaining_df.count() // batch_size)
        representatives_df = remaining_df.mapInArrow(
            find_local_components, "node long, first long, rank long"
        )
        return representatives_df.groupBy("node").agg(
            min_by("first", "rank").alias("component")
        )

    return connected_components(edges_df, contract)


def find_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges, and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


def _find_representatives(
    src: np.ndarray, dst: np.ndarray, seed: int
) -> pa.RecordBatch:
    """Return each ``node``, the reachable node with the lowest seeded hash (``first``), and that hash (``rank``)."""
    nodes, root = find_roots(src, dst)
    rank = splitmix64(splitmix64(nodes.astype(np.uint64)) + np.uint64(seed)).view(
        np.int64
    )
    sort_order = np.lexsort((rank, root))
    representatives = sort_order[np.searchsorted(root[sort_order], root)]
    return pa.record_batch(
        [nodes, nodes[representatives], rank[representatives]],
        ["node", "first", "rank"],
    )


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Yield tables of ``batch_size`` rows, followed by a smaller table with any remaining rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        while n_rows >= batch_size:
            table = pa.Table.from_batches(buffer)
            yield table[:batch_size]
            buffer = table[batch_size:].to_batches()
            n_rows = n_rows - batch_size
    if n_rows:
        yield pa.Table.from_batches(buffer)
