"""Build a prefix trie over conversation turns and measure how much text prefix sharing saves.

Each conversation is reduced to its *path*, the ordered ids of its turns. Sorting by path makes every node's members
contiguous, so the trie needs no pointers. Paths are range-partitioned into shards, and each task sorts one shard as a
padded matrix of turn ids. A node starts wherever a row differs from the previous row in that column or an earlier one,
and each of its metrics is a sum or minimum over the rows up to the next start.

Each shard also receives two *ghost rows*: the last path of the previous shard and the first of the next. They are
excluded from the metrics, but identify the nodes that span shards, whose partial aggregates are merged afterwards. This
avoids skew: a prefix shared by a third of all conversations is processed by a third of all tasks.

Very long conversations are not collected in full. Their paths are truncated once they diverge from all others, since
the remaining nodes form a linear chain.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    lag,
    lead,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from muster.llm.batches import lengths_to_offsets
from muster.llm.tables import stored
from muster.llm.words import whole_text
from muster.operators.joins import lookup_join, union_by_name
from muster.operators.numbering import number_rows
from muster.operators.small import broadcast_if_small

SHARD_TURNS = 500_000
SEGMENT_TURNS = 10_000
ID_BYTES = 16
SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", *SUM_COLUMNS, "ends_sha256"]

_FIRST_BAND, _WIDEST_BAND = 8, 4096
_BEFORE, _OWN, _AFTER = -1, 0, 1
_PARTIAL_NODE_SCHEMA = """
    conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    ends string, key binary, parent_key binary, shard int"""


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return one row per distinct prefix of turns, including the empty root at ``depth`` 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` can supply additional ``conv_id``
    values that have no turns. A node's members are the conversations with its prefix, and its subtree includes itself.

    - ``conv_id`` is the node's smallest member id, and ``parent_conv_id`` is its parent's, or null for the root.
    - ``n_convs``, ``n_children`` and ``n_leaves`` count its members, its children and the leaves of its subtree.
    - ``saved_tokens`` is the number of code points saved in its subtree by storing each node's last turn only once.
    - ``ends_sha256`` is the hash of the ids of the members that end at the node, ascending and comma-separated.

    Turns are compared by a 128-bit hash of their full role and text, with nulls treated as empty. A null ``turn``
    sorts first and ties are broken by hash, so a duplicate row counts as a repeated turn. Rows with a null ``conv_id``
    are dropped and extra columns are ignored. With no conversations the result is empty, without even a root.
    ``shard_turns`` and ``segment_turns`` only control partitioning and do not affect the result.
    """
    steps, chains = _split_long_conversations(
        stored(_hash_turns(turns, conversations), "steps"), segment_turns
    )
    nodes = _build_nodes(stored(_build_paths(steps), "paths"), shard_turns)
    if chains is None:
        return nodes
    chain_starts = broadcast_if_small(
        chains.groupBy("conv_id").agg(F.min("depth").alias("depth"))
    )
    return union_by_name(
        lookup_join(nodes, chain_starts, chain_starts.columns, "left_anti"), chains
    )


def shard_nodes(paths: pa.Table) -> pa.Table:
    """Build the nodes with a member in this shard. Nodes containing a ghost row get a ``key`` shared across shards."""
    order, lcp = sort_paths(
        paths["path"].to_pylist(),
        ties=[paths["side"].to_numpy(), paths["conv_id"].to_numpy()],
    )
    paths = paths.take(order)
    conv_ids = paths["conv_id"].to_numpy()
    is_local = paths["side"].to_numpy() == _OWN
    chars = paths["chars"]
    lengths = pc.list_value_length(chars).to_numpy().astype(np.int64)

    # Enumerate the non-padding cells of the sorted matrix in column-major order. Column 0 is the root.
    row_starts = lengths_to_offsets(lengths + 1)
    cell_rows = np.repeat(np.arange(len(paths)), lengths + 1)
    cells = np.argsort(np.arange(row_starts[-1]) - row_starts[cell_rows], kind="stable")
    row = cell_rows[cells]
    depth = cells - row_starts[row]
    is_start = depth > lcp[row]
    is_end = depth == lengths[row]
    starts = np.flatnonzero(is_start)

    def sum_by_node(values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(
            np.where(is_local[row], values, 0).astype(np.int64), starts
        )

    # A row saves the turns it shares with the previous row, and ends in a leaf unless it is a prefix of the next row.
    char_offsets = lengths_to_offsets(pc.list_flatten(chars).to_numpy())
    first_turn = lengths_to_offsets(lengths)[row]
    turn_index = first_turn + np.maximum(depth - 1, 0)
    saved = (
        char_offsets[np.maximum(first_turn + lcp[row], turn_index)]
        - char_offsets[turn_index]
    )
    ends_in_leaf = np.append(lcp[1:], -1) < lengths
    sums = [
        sum_by_node(1),
        sum_by_node(~is_end & (depth >= lcp[row])),
        sum_by_node(ends_in_leaf[row]),
        sum_by_node(saved),
    ]
    min_conv_ids = np.minimum.reduceat(
        np.where(is_local, conv_ids, np.iinfo(np.int64).max)[row], starts
    )
    terminal_ids = pa.array(conv_ids[row[is_end & is_local[row]]]).cast(pa.string())

    cell_to_node = np.empty_like(cells)
    cell_to_node[cells] = np.cumsum(is_start) - 1
    parent = cell_to_node[cells[starts] - 1]
    is_root = depth[starts] == 0
    keys = np.full(len(starts), None)
    for ghost in np.flatnonzero(~is_local):
        for node, key in zip(
            cell_to_node[row_starts[ghost] :],
            _prefix_keys(paths["path"][ghost].as_py()),
            strict=False,
        ):
            keys[node] = key
    nodes = {
        "conv_id": min_conv_ids,
        "depth": depth[starts],
        "parent_conv_id": pa.array(min_conv_ids[parent], mask=is_root),
        **dict(zip(SUM_COLUMNS, sums, strict=True)),
        "ends": pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(sum_by_node(is_end)), terminal_ids
            ),
            ",",
        ),
        "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array(keys[parent], pa.binary(), mask=is_root),
        "shard": pa.repeat(paths["shard"][0], len(starts)),
    }
    return pa.table(nodes).filter(sums[0] > 0)


def sort_paths(
    paths: list[bytes], ties: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and each path's longest common prefix (LCP) with its predecessor, in turns (-1 if first).

    The matrix is built in column bands of doubling width, each containing only the rows that are still tied. This
    avoids padding every path to the length of one very long conversation.
    """
    lengths = np.array([len(path) // ID_BYTES for path in paths])
    first_turn = lengths_to_offsets(lengths)
    # Rank the ids in byte order to match Spark's range partitioning. The last entry is the padding value.
    turn_ids = np.append(
        np.unique(np.frombuffer(b"".join(paths), f"S{ID_BYTES}"), return_inverse=True)[
            1
        ],
        -1,
    )

    order = np.lexsort(ties[::-1])
    lcp = np.append(-1, np.zeros(len(paths) - 1, np.int64))
    tied, depth = np.arange(len(paths)), 0
    while len(tied):
        rows = order[tied]
        columns = np.arange(depth, depth + min(max(depth, _FIRST_BAND), _WIDEST_BAND))
        matrix = turn_ids[
            np.where(
                columns < lengths[rows, None], first_turn[rows, None] + columns, -1
            )
        ]
        matches_previous = lcp[tied] == depth
        band_order = np.lexsort([*matrix.T[::-1], np.cumsum(~matches_previous)])
        matrix, order[tied] = matrix[band_order], rows[band_order]
        changed = np.logical_or.accumulate(
            (matrix != np.roll(matrix, 1, axis=0)) | (matrix < 0), axis=1
        )
        lcp[tied] += matches_previous * np.count_nonzero(~changed, axis=1)
        depth += len(columns)
        tied = np.flatnonzero((lcp == depth) | np.append(lcp[1:] == depth, False))
    return order, lcp


def _build_nodes(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Build the nodes of every shard and merge the partial aggregates of nodes that span shards."""
    parts = stored(
        _shards(paths, shard_turns)
        .groupBy("shard")
        .applyInArrow(shard_nodes, _PARTIAL_NODE_SCHEMA),
        "trie-parts",
    )

    boundary_parts = parts.where("key IS NOT NULL")
    totals = (F.sum(name).alias(name) for name in SUM_COLUMNS)
    merged = boundary_parts.groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *totals
    )
    merged = stored(
        merged.join(_compute_end_digests(boundary_parts), "key", "left"),
        "trie-boundaries",
    )

    local_nodes = parts.where("key IS NULL").withColumn(
        "ends_sha256", sha2("ends", 256)
    )
    nodes = union_by_name(
        local_nodes, merged.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
    )
    parents = broadcast_if_small(
        merged.selectExpr("key AS parent_key", "conv_id AS parent_conv_id")
    )
    resolved_nodes = lookup_join(
        nodes.where("parent_key IS NOT NULL").drop("parent_conv_id"),
        parents,
        ["parent_key"],
    )
    return union_by_name(nodes.where("parent_key IS NULL"), resolved_nodes).select(
        NODE_COLUMNS
    )


def _prefix_keys(path: bytes) -> Iterator[bytes]:
    hasher = hashlib.sha256()
    for start in range(0, len(path) + 1, ID_BYTES):
        yield hasher.digest()
        hasher.update(path[start : start + ID_BYTES])


def _hash_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Reduce each turn to its ``conv_id`` and a compact ``step`` struct. Text is hashed before any shuffle."""
    role, text = whole_text("role"), whole_text()
    digest = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    step = struct(
        "turn", substring(digest, 1, ID_BYTES).alias("id"), length(text).alias("chars")
    )
    steps = turns.select(col("conv_id").cast("long"), step.alias("step"))
    if conversations is not None:
        steps = union_by_name(steps, conversations.select(col("conv_id").cast("long")))
    return steps.dropna(subset="conv_id")


def _build_paths(steps: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the steps of each ``conv_id`` into its ``path`` and per-turn character counts (``chars``)."""
    ordered = steps.groupBy("conv_id", *extra_keys).agg(
        sort_array(collect_list("step")).alias("steps")
    )
    path = unhex(array_join(transform("steps.id", lambda turn_id: F.hex(turn_id)), ""))
    return ordered.select("conv_id", *extra_keys, path.alias("path"), "steps.chars")


def _split_long_conversations(
    steps: DataFrame, segment_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the steps with long conversations truncated, and their nodes from the cutoff on (None if none are long).

    Long conversations are numbered across tasks and compared segment by segment. Each is truncated one turn after the
    first segment that is unique at its position, where neither the node nor its parent is shared.
    """
    lengths = steps.groupBy("conv_id").agg(count("step").alias("length"))
    long_convs = broadcast_if_small(lengths.where(col("length") >= segment_turns))
    if long_convs.isEmpty():
        return steps, None

    long_conv_steps = lookup_join(
        steps.dropna(subset="step"), long_convs, ["conv_id"], "inner"
    )
    numbered = number_rows(long_conv_steps, ["step"], ["conv_id"], "depth")
    segments = _build_paths(
        numbered.withColumn("end", ceil(col("depth") / segment_turns) * segment_turns),
        "end",
    )
    unique_conv_id = when(count("*") == 1, F.min("conv_id")).alias("conv_id")
    unique_segments = (
        segments.groupBy("end", xxhash64("path"))
        .agg(unique_conv_id)
        .dropna(subset="conv_id")
    )
    cutoffs = unique_segments.groupBy("conv_id").agg((F.min("end") + 1).alias("cut"))
    steps_with_cutoff = lookup_join(numbered, broadcast_if_small(cutoffs), ["conv_id"])
    chains = steps_with_cutoff.where("depth >= cut").selectExpr(
        "conv_id",
        "depth",
        "conv_id AS parent_conv_id",
        "1L AS n_convs",
        "if(depth < length, 1L, 0L) AS n_children",
        "1L AS n_leaves",
        "0L AS saved_tokens",
        "sha2(if(depth < length, '', string(conv_id)), 256) AS ends_sha256",
    )
    prefix_steps = steps_with_cutoff.where("(depth > cut) IS NOT TRUE").select(
        steps.columns
    )
    return (
        union_by_name(
            lookup_join(steps, long_convs, ["conv_id"], "left_anti"), prefix_steps
        ),
        chains,
    )


def _shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Assign each path a ``shard`` and copy boundary paths to adjacent shards as ghost rows, marked by ``side``."""
    n_cells = paths.agg(zeroifnull(F.sum(size("chars") + 1))).first()[0]
    n_shards = max(
        math.ceil(n_cells / shard_turns),
        paths.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = paths.repartitionByRange(n_shards, "path", "conv_id")
    # Materialize the shards, because range boundaries are sampled and would change on recomputation.
    sharded = stored(partitioned.withColumn("shard", spark_partition_id()), "shards")

    row = struct("path", "conv_id", "chars")
    shard_window = Window.orderBy("shard")
    bounds = sharded.groupBy("shard").agg(
        F.min(row).alias("first"), F.max(row).alias("last")
    )
    adjacent_shards = {
        "earlier": lag("shard").over(shard_window),
        "later": lead("shard").over(shard_window),
    }
    bounds = bounds.join(bounds.select("shard").withColumns(adjacent_shards), "shard")
    ghosts = bounds.selectExpr(
        f"stack(2, later, {_BEFORE}, last, earlier, {_AFTER}, first) AS (shard, side, row)"
    )
    return union_by_name(
        sharded.withColumn("side", lit(_OWN)),
        ghosts.dropna(subset="shard").select("shard", "side", "row.*"),
    )


def _compute_end_digests(boundary_parts: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for nodes that span shards. SHA-256 is sequential, so chunks are streamed in shard order."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["key"], batch["ends"], strict=True)
        )
        for key, group in groupby(chunks, lambda chunk: chunk[0].as_py()):
            hasher = hashlib.sha256()
            for i, (_, ends) in enumerate(group):
                hasher.update(b"," * (i > 0) + ends.as_py().encode())
            yield pa.record_batch([[key], [hasher.hexdigest()]], ["key", "ends_sha256"])

    chunks = (
        boundary_parts.where("ends <> ''")
        .repartition("key")
        .sortWithinPartitions("key", "shard")
        .select("key", "ends")
    )
    return chunks.mapInArrow(hash_partition, "key binary, ends_sha256 string")
