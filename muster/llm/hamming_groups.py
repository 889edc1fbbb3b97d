"""Near-duplicate grouping by SimHash Hamming distance, using deletion-variant signatures.

Based on Zhang, Qin, Wang, Sun and Lu, "HmSearch" (SSDBM 2013). When split into ``radius // 2 + 1`` segments, two
fingerprints within the radius have a segment that differs in at most one bit. Treating that bit as a wildcard makes
the segments equal. Each fingerprint is therefore indexed under 64 *variants*, one per bit, and only fingerprints that
share a variant are compared. The segments are about twice as long as exact matching allows, so far more selective.

Fingerprints are deduplicated before indexing. Skewed variants are split into tiles, and the tile pairs are distributed
across tasks. A task emits only enough edges to keep its matches connected, rather than every matching pair.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    xxhash64,
)

from muster.llm.batches import lengths_to_offsets
from muster.llm.components import label_components, find_roots
from muster.llm.tables import stored
from muster.llm.words import whole_text
from muster.operators.joins import lookup_join
from muster.operators.small import broadcast_if_small

BITS = 64
RADIUS = 4
SHINGLE_WORDS = 4
SEED = 42
TILE_SIZE = 16_384

_CHUNK_SIZE = 1 << 18


def group_by_fingerprint(
    docs: DataFrame,
    radius: int = RADIUS,
    shingle_size: int = SHINGLE_WORDS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``component_size`` and a ``kept`` flag for each row.

    Documents are connected when their :func:`shingle_fingerprint` values differ in at most ``radius`` bits, with no
    false negatives. ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is kept.

    Texts are never truncated or shuffled. Null texts and texts without words get fingerprint 0, which is matched like
    any other. Duplicate rows are preserved, empty input gives empty output, and extra columns are ignored. Rows with a
    null id can connect other rows but are never kept, and a component with only such rows has a null id.
    """
    fingerprints = stored(
        docs.select(
            "doc_id", shingle_fingerprint("text", shingle_size).alias("fingerprint")
        ),
        "fingerprints",
    )
    deduped = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id"), count("*").alias("copies")
    )
    deduped = stored(deduped, "fingerprint-classes")
    labels = label_components(find_spanning_edges(deduped, radius, tile_size)).toDF(
        "fingerprint", "component"
    )
    labelled = deduped.join(labels, "fingerprint", "left").withColumn(
        "component", nvl("component", "fingerprint")
    )
    component_aggs = [
        F.min("least_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
    ]
    resolved = lookup_join(
        labelled, labelled.groupBy("component").agg(*component_aggs), ["component"]
    )
    return lookup_join(fingerprints, resolved, ["fingerprint"]).selectExpr(
        "doc_id",
        "fingerprint",
        "component_id",
        "component_size",
        "(doc_id = component_id) IS TRUE AS kept",
    )


def shingle_fingerprint(
    text: Column | str, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes, counting duplicates.

    A shingle is ``shingle_size`` consecutive words (all if there are fewer), joined by spaces with A-Z lower-cased.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _compute_simhash(text.as_py().lower().split(), shingle_size)
                for text in texts
            ),
            pa.int64(),
        )

    return compute_fingerprints(whole_text(text).cast("binary"))


def find_spanning_edges(
    distinct_fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` that give the same components as all ``fingerprint`` pairs within ``radius``."""
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    segments = _split_mask(-1, radius // 2 + 1)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in _rebatch_by_cell(batches):
            nodes = roots = np.empty(0, np.int64)
            for left, right in _generate_candidate_pairs(
                *(column.to_numpy() for column in entries.columns), segments, radius
            ):
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= radius
                ) & (left != right)
                if is_match.any():
                    nodes, roots = find_roots(
                        np.append(nodes, left[is_match]),
                        np.append(roots, right[is_match]),
                    )
            yield pa.record_batch(
                [nodes[nodes != roots], roots[nodes != roots]], ["a", "b"]
            )

    cells = (
        _assign_cells(distinct_fingerprints.select("fingerprint"), segments, tile_size)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(find_partition_edges, "a long, b long").distinct()


def _compute_simhash(words: list[bytes], shingle_size: int) -> int:
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_size, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, np.int32)
        )
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _split_mask(mask: int, n_parts: int) -> list[int]:
    """Split the set bits of ``mask``, in order, into ``n_parts`` masks of roughly equal size."""
    bits = np.int64(1) << np.arange(BITS)
    return [
        int(np.bitwise_or.reduce(part))
        for part in np.array_split(bits[bits & mask != 0], n_parts)
    ]


def _assign_cells(
    fingerprints: DataFrame, segments: list[int], tile_size: int
) -> DataFrame:
    """Assign each ``fingerprint`` and ``wildcard`` bit a ``cell`` key: its variant, salted by tile pair if skewed."""
    wildcard = col("wildcard")
    segment_by_bit = [next(s for s in segments if s >> bit & 1) for bit in range(BITS)]
    segment = _long_array_literal(segment_by_bit)[wildcard]
    bit_positions = explode(sequence(lit(0), lit(BITS - 1)))
    wildcard_mask = call_function("shiftleft", lit(1).cast("long"), wildcard)
    variant = col("fingerprint").bitwiseAND(segment).bitwiseOR(wildcard_mask)

    # Each variant covers two segment values, so counting those (far fewer rows) finds every skewed variant.
    with_segment = fingerprints.withColumn(
        "segment", explode(_long_array_literal(segments))
    )
    segment_counts = with_segment.groupBy(
        "segment", expr("fingerprint & segment AS fingerprint")
    ).count()
    skewed_variants = (
        segment_counts.where(col("count") > tile_size / 2)
        .withColumn("wildcard", bit_positions)
        .where(segment == col("segment"))
        .groupBy("wildcard", variant.alias("variant"))
        .agg(ceil(F.sum("count") / tile_size).alias("tiles"))
    )

    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    entries = (
        fingerprints.repartition(n_partitions, "fingerprint")
        .withColumn("wildcard", bit_positions)
        .withColumn("variant", variant)
    )
    n_tiles = coalesce("tiles", lit(1))
    tile = pmod(xxhash64("fingerprint"), n_tiles)
    other_tile = col("other")
    cell = xxhash64(
        "wildcard", "variant", least(tile, other_tile), greatest(tile, other_tile)
    )
    return (
        lookup_join(
            entries, broadcast_if_small(skewed_variants), ["wildcard", "variant"]
        )
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .select(cell.alias("cell"), "wildcard", "fingerprint")
    )


def _long_array_literal(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<long>")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``cell`` so that no cell is split across tables."""
    buffer, n_rows = [], 0
    for batch in batches:
        cells = batch["cell"].to_numpy()
        if n_rows >= _CHUNK_SIZE and (split_idx := np.searchsorted(cells, cells[-1])):
            yield pa.Table.from_batches([*buffer, batch[:split_idx]])
            buffer, n_rows, batch = [], 0, batch[split_idx:]
        buffer.append(batch)
        n_rows += len(batch)
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _generate_candidate_pairs(
    cells: np.ndarray,
    wildcards: np.ndarray,
    fingerprints: np.ndarray,
    segments: list[int],
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate fingerprint pairs within each cell.

    A cell handles the pairs that differ in its wildcard bit. Pairs with an equal segment share all of that segment's
    variants, so only the first variant handles them. The bits outside the segment are split into one more block than
    the number of bits that may still differ. A pair must also match on one block, which avoids quadratic cost in
    large cells.
    """
    wildcard_masks = np.int64(1) << wildcards.astype(np.int64)
    for segment in segments:
        in_segment = wildcard_masks & segment != 0
        is_set = fingerprints & wildcard_masks != 0
        is_first = wildcards == (segment & -segment).bit_length() - 1
        for left, right, n_blocks in [
            (in_segment & ~is_set, in_segment & is_set, radius),
            (is_first, is_first, radius + 1),
        ]:
            sides = [(cells[side], fingerprints[side]) for side in (left, right)]
            for block in _split_mask(~segment, n_blocks) if n_blocks else ():
                yield from _equality_join(
                    *((keys ^ (values & block), values) for keys, values in sides)
                )


def _equality_join(
    left: tuple, right: tuple
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Inner-join two ``(keys, values)`` inputs on their keys, yielding the matched values in bounded chunks."""
    left_keys, left_values = np.take(left, np.argsort(left[0]), axis=1)
    right_keys, right_values = np.take(right, np.argsort(right[0]), axis=1)
    first_match = np.searchsorted(right_keys, left_keys)
    offsets = lengths_to_offsets(
        np.searchsorted(right_keys, left_keys, side="right") - first_match
    )
    for start in range(0, offsets[-1], _CHUNK_SIZE):
        pair_idx = np.arange(start, min(start + _CHUNK_SIZE, offsets[-1]))
        left_idx = np.searchsorted(offsets, pair_idx, side="right") - 1
        yield left_values[left_idx], right_values[
            first_match[left_idx] + pair_idx - offsets[left_idx]
        ]
