"""Exact similarity join that finds the edges still missing in a large set of similar, mostly clustered texts.

Only edges between components matter, which allows three lossless pruning steps. First, shingles that occur in only
one component are dropped. Second, prefix and positional filtering apply: sufficiently similar sets must share one of
their rarest remaining shingles, early enough to still reach the required overlap (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", WWW 2008). Third, those filters run on whole groups of texts at once.
Candidate groups are compared in tiles of bounded size, which emit only the edges needed to connect their components,
so text pairs are never materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from muster.llm.components import find_roots
from muster.llm.tables import stored
from muster.operators.joins import lookup_join

TILE_SHINGLES = 1 << 18
TILE_TEXTS = 1 << 10
_COLUMN_CHUNK_SIZE = 1 << 12


def find_remaining_edges(
    shingle_sets: DataFrame, threshold_pct: int, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting all components that have sets at least ``threshold_pct`` percent similar.

    ``shingle_sets`` has the columns ``node``, ``shingles`` and ``component`` (null for a node with no edges yet).
    """
    members = stored(_find_candidate_members(shingle_sets, threshold_pct), "crowd")
    pairs = stored(_find_candidate_group_pairs(members, threshold_pct), "crowd-groups")
    if pairs.isEmpty():
        return shingle_sets.select(
            col("node").alias("a"), col("node").alias("b")
        ).limit(0)

    paired_groups = pairs.select(
        explode(array("one", "other")).alias("group")
    ).distinct()
    tiles = stored(
        _split_into_tiles(
            lookup_join(members, paired_groups, ["group"], "inner"), tile_shingles
        ),
        "crowd-tiles",
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            tiles.select(col("group").alias(side), col("tile").alias(f"{side}_tile")),
            side,
        )
    pairs = pairs.where("one <> other OR one_tile <= other_tile")
    for side in ("one", "other"):
        pairs = lookup_join(
            pairs,
            tiles.toDF(side, f"{side}_tile", f"{side}_texts"),
            [side, f"{side}_tile"],
            "inner",
        )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns, strict=True):
                yield _find_edges_between(left.values, right.values, threshold_pct)

    return pairs.select("one_texts", "other_texts").mapInArrow(
        compare_tiles, "a long, b long"
    )


def _find_candidate_members(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the nodes that share enough shingles with other components to reach the threshold.

    ``shared`` lists those shingles, rarest first. A ``group`` is either a component or the unlinked nodes with the
    same minimum shared shingle, which tend to be similar.
    """
    component = coalesce("component", "node").alias("component")
    postings = shingle_sets.select(
        "node", component, explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        (F.min("component") != F.max("component")).alias("is_shared"),
    )
    shared = (
        lookup_join(
            postings.drop("component"),
            shingle_stats.where("is_shared"),
            ["shingle"],
            "inner",
        )
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("holders", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    group = struct(
        "component",
        when(col("component").isNull(), array_min("shared")).alias("shingle"),
    )
    return (
        shared.join(
            shingle_sets.select(
                "node", "component", F.size("shingles").cast("long").alias("size")
            ),
            "node",
        )
        .where(F.size("shared").cast("long") * 100 >= threshold_pct * col("size"))
        .select(group.alias("group"), "node", component, "size", "shared")
    )


def _find_candidate_group_pairs(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the group pairs (``one``, ``other``) that could produce a new edge, including self-pairs.

    The overlap of two sets is bounded by the number of shingles from their rarest common one onward. This gives
    ``partner``, the maximum size of a matching set. For the smaller set, that bound must be at least its own size.
    """
    size = col("size")
    n_shared = F.size("shared").cast("long")
    prefix = F.slice(
        "shared", 1, (n_shared - ceil(size * threshold_pct / 100) + 1).cast("int")
    )
    postings = members.select(
        "group",
        "size",
        n_shared.alias("n_shared"),
        posexplode(prefix).alias("at", "shingle"),
    )
    max_match_size = (
        floor((col("n_shared") - col("at")) * (100 + threshold_pct) / threshold_pct)
        - size
    )
    bounds = postings.groupBy("shingle", "group").agg(
        F.min("size").alias("size"), F.max(max_match_size).alias("partner")
    )

    smaller = bounds.where("partner >= size").toDF(
        "shingle", "other", "other_size", "other_partner"
    )
    matches = bounds.join(smaller, "shingle").where(
        "other_size <= partner AND size <= other_partner"
    )
    pairs = matches.where("group <> other OR group.component IS NULL")
    return pairs.select(
        least("group", "other").alias("one"), greatest("group", "other").alias("other")
    ).distinct()


def _split_into_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash-partition each group into enough ``texts`` lists to keep each roughly within the tile size limits."""
    tiles_needed = greatest(
        F.sum(F.size("shared")) / tile_shingles, count("*") / TILE_TEXTS
    )
    tile_counts = members.groupBy("group").agg(ceil(tiles_needed).alias("tiles"))
    return (
        lookup_join(members, tile_counts, ["group"])
        .groupBy("group", pmod(xxhash64("node"), col("tiles")).alias("tile"))
        .agg(collect_list(struct("component", "size", "shared")).alias("texts"))
    )


def _find_edges_between(
    left: pa.StructArray, right: pa.StructArray, threshold_pct: int
) -> pa.RecordBatch:
    overlaps = _compute_intersection_sizes(left.field("shared"), right.field("shared"))
    unions = (
        np.add.outer(left.field("size").to_numpy(), right.field("size").to_numpy())
        - overlaps
    )
    left_idx, right_idx = np.nonzero(100 * overlaps >= threshold_pct * unions)
    nodes, roots = find_roots(
        left.field("component").to_numpy()[left_idx],
        right.field("component").to_numpy()[right_idx],
    )
    return pa.record_batch([roots[nodes != roots], nodes[nodes != roots]], ["a", "b"])


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the ``left`` and ``right`` sets by multiplying incidence matrices."""
    common = pa.array(
        np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    )

    def iter_incidence_chunks(sets: pa.ListArray) -> Iterator[np.ndarray]:
        row = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        column = pc.index_in(sets.flatten(), common).fill_null(-1).to_numpy()
        for start in range(0, len(common), _COLUMN_CHUNK_SIZE):
            matrix = np.zeros(
                (len(sets), min(_COLUMN_CHUNK_SIZE, len(common) - start)), np.float32
            )
            in_chunk = (start <= column) & (column < start + _COLUMN_CHUNK_SIZE)
            matrix[row[in_chunk], column[in_chunk] - start] = 1
            yield matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for left_chunk, right_chunk in zip(
        iter_incidence_chunks(left), iter_incidence_chunks(right), strict=True
    ):
        overlaps += (left_chunk @ right_chunk.T).astype(np.int64)
    return overlaps
