"""Find all fingerprints within a Hamming radius using permuted block tables and only built-in Spark functions.

When split into ``radius + k`` blocks, two fingerprints within the radius match on at least ``k`` blocks. Each
combination of ``k`` blocks is therefore the key of one table, equivalent to permuting those blocks to the front, and
only fingerprints with equal keys are compared. A larger ``k`` gives longer keys at the cost of more tables, and is
chosen based on the number of fingerprints.

Each bucket is compared as a single array, and a pair counts only in the first table where its keys match, so pairs
are never materialized as rows. Skewed buckets are split into tiles, and the tile pairs are distributed across tasks.
"""

import math
from collections.abc import Callable
from itertools import combinations, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from muster.functions.binding import let
from muster.llm.tables import stored
from muster.llm.words import indices
from muster.operators.joins import lookup_join, union_by_name

FINGERPRINT_BITS = 64
TILE_SIZE = 1024

_BUCKET_KEY = ["table", "key"]
_MEAN_BUCKET_SIZE = 128
# Skewed buckets are detected by sampling one in N fingerprints. The sample affects only the plan, not the result.
_SAMPLING_INTERVAL = 8


class BlockTable(NamedTuple):
    """A table's key bitmask, and the masks of the blocks skipped before its last key block (``passed_over``)."""

    mask: int
    passed_over: list[int]


def key_blocks_for(n_fingerprints: int, radius: int) -> int:
    """Choose the number of blocks per key: enough to keep buckets small, capped at the lowest-cost choice."""

    def estimate_bucket_size(n_key_blocks: int) -> float:
        return n_fingerprints / 2 ** (
            FINGERPRINT_BITS * n_key_blocks / (radius + n_key_blocks)
        )

    def estimate_cost(n_key_blocks: int) -> float:
        return math.comb(radius + n_key_blocks, radius) * (
            1 + estimate_bucket_size(n_key_blocks)
        )

    candidates = range(1, FINGERPRINT_BITS - radius + 1)
    return min(
        [
            min(candidates, key=estimate_cost),
            *(k for k in candidates if estimate_bucket_size(k) <= _MEAN_BUCKET_SIZE),
        ]
    )


def build_block_tables(radius: int, n_key_blocks: int) -> list[BlockTable]:
    """Build one table per combination of key blocks, in block order. Masks are signed, like the fingerprints."""
    n_blocks = radius + n_key_blocks
    boundaries = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [
        (1 << stop) % (1 << FINGERPRINT_BITS) - (1 << start)
        for start, stop in pairwise(boundaries)
    ]
    return [
        BlockTable(
            sum(block_masks[i] for i in selected),
            [block_masks[i] for i in range(selected[-1]) if i not in selected],
        )
        for selected in combinations(range(n_blocks), n_key_blocks)
    ]


def neighbourhoods(
    distinct: DataFrame,
    radius: int,
    summarize: Callable[[Column], Column],
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return rows of ``fingerprint`` and ``near``: ``summarize`` applied to an array of neighbours within the radius.

    ``distinct`` must have one narrow row per non-null ``fingerprint``. A fingerprint may appear in zero or more output
    rows. Across those rows, the arrays contain each of its neighbours exactly once.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1}")
    tables = build_block_tables(radius, key_blocks_for(distinct.count(), radius))
    skipped_masks = expr(
        f"array({', '.join(_bigint_array_sql(table.passed_over) for table in tables)})"
    )[col("table")]

    def summarize_neighbours(member: Column) -> Column:
        def is_first_match(other: Column) -> Column:
            diff_bits = member.fingerprint.bitwiseXOR(other.fingerprint)
            is_neighbour = (bit_count(diff_bits) <= radius) & (diff_bits != 0)
            return is_neighbour & forall(
                skipped_masks, lambda mask: diff_bits.bitwiseAND(mask) != 0
            )

        def build_summary(neighbours: Column) -> Column:
            return when(
                size(neighbours) > 0,
                struct(member.fingerprint.alias("fingerprint"), summarize(neighbours)),
            )

        return let(F.filter("others", is_first_match), build_summary)

    tile_pairs_df = _build_tile_pairs(
        distinct, [table.mask for table in tables], tile_size
    )
    return tile_pairs_df.select(
        inline(array_compact(transform("members", summarize_neighbours))).alias(
            "fingerprint", "near"
        )
    )


def _build_tile_pairs(
    distinct: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Build the ``members`` and ``others`` arrays to compare per ``table``: a bucket and itself, or a tile pair."""
    n_partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fingerprint = col("member.fingerprint")
    members_agg = collect_list("member").alias("members")
    entries_df = (
        distinct.repartition(n_partitions, "fingerprint")
        .select(struct("*").alias("member"))
        .select(
            "member", posexplode(expr(_bigint_array_sql(masks))).alias("table", "mask")
        )
        .select("table", fingerprint.bitwiseAND(col("mask")).alias("key"), "member")
    )
    sample_by_bucket = entries_df.where(
        pmod(xxhash64(fingerprint), lit(_SAMPLING_INTERVAL)) == 0
    ).groupBy(_BUCKET_KEY)
    tile_counts_df = sample_by_bucket.agg(
        ceil(count("*") * _SAMPLING_INTERVAL / tile_size).alias("n_tiles")
    )
    skewed_df = stored(tile_counts_df.where("n_tiles > 1"), "buckets")

    small_buckets_df = (
        lookup_join(entries_df, skewed_df, _BUCKET_KEY, "left_anti")
        .repartition(n_partitions, *_BUCKET_KEY)
        .groupBy(_BUCKET_KEY)
        .agg(members_agg)
    )
    tiles_df = (
        lookup_join(entries_df, skewed_df, _BUCKET_KEY, "inner")
        .groupBy(
            *_BUCKET_KEY,
            "n_tiles",
            pmod(xxhash64("table", fingerprint), "n_tiles").alias("tile"),
        )
        .agg(members_agg)
        .select(
            *_BUCKET_KEY,
            "tile",
            explode(indices(col("n_tiles"))).alias("other_tile"),
            "members",
        )
        .repartition(n_partitions, *_BUCKET_KEY, "tile", "other_tile")
    )
    join_keys = [*_BUCKET_KEY, "tile", "other_tile"]
    other_tiles_df = tiles_df.toDF(
        *_BUCKET_KEY, "other_tile", "tile", "others"
    ).repartition(n_partitions, *join_keys)
    return union_by_name(
        small_buckets_df.where("size(members) > 1").withColumn(
            "others", col("members")
        ),
        tiles_df.join(other_tiles_df.hint("merge"), join_keys),
    )


def _bigint_array_sql(values: list[int]) -> str:
    return f"cast(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"
