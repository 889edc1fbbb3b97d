"""Generate near-duplicate candidate pairs with an LSH forest.

Based on Bawa, Condie and Ganesan, "LSH Forest: self-tuning indexes for similarity search" (WWW 2005). Each tree
assigns every text a path of MinHash labels and is represented as the texts sorted by path, so texts with longer common
prefixes are closer together. The trees are range-partitioned, so even a dense cluster is spread over many tasks.

A *region* is the set of texts that share the first :data:`REGION_DEPTH` labels in a tree. Two texts with similarity
0.75 share no region with probability ``(1 - 0.75 ** 4) ** 32``, or 5 in a million; at 0.8 it is 5 in 100 million.
A region of up to :data:`LEAF_SIZE` texts is a leaf, in which all pairs are candidates. In a larger, *dense* region,
each text's prefix is extended until at most that many texts share it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from muster.llm.minhash import compute_signatures
from muster.operators.joins import lookup_join
from muster.operators.numbering import range_partition_and_sort

NUM_TREES = 32
REGION_DEPTH = 4
MAX_DEPTH = 8
LEAF_SIZE = 8
NUM_CANDIDATE_NEIGHBOURS = 2


def compute_tree_paths(shingle_sets: pa.ListArray) -> dict[str, pa.ListArray]:
    """Compute each set's path in every tree: 16-bit region labels in ``heads``, deeper 8-bit labels in ``tails``."""
    labels = compute_signatures(shingle_sets, NUM_TREES * MAX_DEPTH).reshape(
        -1, MAX_DEPTH
    )
    heads = labels[:, :REGION_DEPTH].astype(">u2").view(">i8").astype(np.int64)
    tails = labels[:, REGION_DEPTH:].astype("u1").view(">i4").astype(np.int32)
    offsets = np.arange(len(shingle_sets) + 1) * NUM_TREES
    return {
        "heads": pa.ListArray.from_arrays(offsets, heads.ravel()),
        "tails": pa.ListArray.from_arrays(offsets, tails.ravel()),
    }


def find_neighbourhoods(texts: DataFrame) -> DataFrame:
    """Return the neighbours of each non-isolated node in the forest.

    ``texts`` must have a ``node`` column and the columns from :func:`compute_tree_paths`.

    ``mates`` lists the nodes that share a leaf region with the node. ``crowds`` has one entry per dense ``region``
    containing it, with its leaf ``depth`` and the ``neighbour`` with the longest common ``prefix``, sorted by prefix
    length descending. The sizes of both arrays are bounded by the number of trees.
    """
    paths = texts.select(
        "node", posexplode(arrays_zip("heads", "tails")).alias("tree", "path")
    )
    trees = paths.select(
        "tree", col("path.heads").alias("head"), col("path.tails").alias("tail"), "node"
    )
    neighbour_pairs = range_partition_and_sort(trees, trees.columns).mapInArrow(
        _walk, "node long, neighbour long, region long, prefix int, depth int"
    )
    in_leaf = col("depth") == REGION_DEPTH
    dense_entry = when(~in_leaf, struct("prefix", "depth", "region", "neighbour"))
    return neighbour_pairs.groupBy("node").agg(
        collect_set(when(in_leaf, col("neighbour"))).alias("mates"),
        sort_array(collect_list(dense_entry), asc=False).alias("crowds"),
    )


def generate_candidate_pairs(neighbourhoods: DataFrame) -> DataFrame:
    """Return distinct candidate pairs ``a < b`` from the output of :func:`find_neighbourhoods`.

    Texts that share a leaf region are all paired. A text in a dense region is paired with its nearest neighbours and
    the region's hub. Edits make a copy diverge from the common path, so the hub is the text with the greatest total
    leaf depth over all trees: it is the most likely original, and the one that most of the region matches.
    """
    dense_nodes = neighbourhoods.where(size("crowds") > 0)
    total_depth = aggregate("crowds.depth", lit(0), lambda acc, depth: acc + depth)
    hubs = (
        dense_nodes.select(
            struct(total_depth.alias("depth"), "node").alias("bid"), "crowds.region"
        )
        .withColumn("region", explode("region"))
        .groupBy("region")
        .agg(F.max("bid")["node"].alias("other"))
    )
    deepest = array_max(
        transform(
            "crowds", lambda entry: struct(entry.depth, entry.region.alias("region"))
        )
    )
    hub_pairs = lookup_join(
        dense_nodes.select("node", deepest["region"].alias("region")), hubs, ["region"]
    ).select("node", "other")
    neighbours = concat(
        "mates",
        F.slice(array_distinct("crowds.neighbour"), 1, NUM_CANDIDATE_NEIGHBOURS),
    )
    pairs = (
        neighbourhoods.select("node", explode(neighbours).alias("other"))
        .union(hub_pairs)
        .where("node <> other")
    )
    return pairs.select(
        least("node", "other").alias("a"), greatest("node", "other").alias("b")
    ).distinct()


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each row of a sorted batch with the rest of its leaf region, or otherwise with its nearest neighbour."""
    for batch in batches:
        tree, head, tail, node = (column.to_numpy() for column in batch.columns)
        prefix_lengths = _common_prefix_lengths(tree, head, tail)
        depth = _leaf_depths(prefix_lengths)
        row_idx = np.arange(len(node))

        prev_prefix = np.append(0, prefix_lengths)
        next_prefix = np.append(prefix_lengths, 0)
        prefix = np.maximum(prev_prefix, next_prefix)
        nearest_idx = row_idx + np.where(next_prefix > prev_prefix, 1, -1) * (
            prefix > 0
        )
        src = [row_idx[depth > REGION_DEPTH]]
        dst = [nearest_idx[depth > REGION_DEPTH]]

        region_ids = np.cumsum(prev_prefix == 0)
        for offset in range(1, LEAF_SIZE):
            left_idx = np.flatnonzero(
                (region_ids[:-offset] == region_ids[offset:])
                & (depth[:-offset] == REGION_DEPTH)
            )
            src += [left_idx, left_idx + offset]
            dst += [left_idx + offset, left_idx]
        src = np.concatenate(src)
        dst = np.concatenate(dst)
        columns = [
            node[src],
            node[dst],
            head[src] ^ tree[src],
            prefix[src].astype(np.int32),
            depth[src],
        ]
        yield pa.record_batch(
            columns, ["node", "neighbour", "region", "prefix", "depth"]
        )


def _common_prefix_lengths(
    tree: np.ndarray, head: np.ndarray, tail: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, in labels, of each path and the next, or 0 if their regions differ."""
    diff_bits = (tail[1:] ^ tail[:-1]).view(np.uint32)
    prefix_lengths = REGION_DEPTH + sum(
        diff_bits >> shift == 0 for shift in (24, 16, 8, 0)
    )
    return np.where(
        (tree[1:] == tree[:-1]) & (head[1:] == head[:-1]), prefix_lengths, 0
    )


def _leaf_depths(prefix_lengths: np.ndarray) -> np.ndarray:
    """Return, for each row, the shortest prefix length shared with fewer than :data:`LEAF_SIZE` other rows.

    The first and last regions may extend past the batch boundary, so they are never treated as leaves.
    """
    overflow_depths = sliding_window_view(
        np.pad(prefix_lengths, LEAF_SIZE), LEAF_SIZE
    ).min(axis=1)
    depth = sliding_window_view(overflow_depths, LEAF_SIZE + 1).max(axis=1) + 1
    region_ids = np.cumsum(np.append(0, prefix_lengths == 0))
    in_boundary_region = (region_ids == 0) | (region_ids == region_ids[-1])
    return np.maximum(depth, REGION_DEPTH + in_boundary_region).astype(np.int32)
