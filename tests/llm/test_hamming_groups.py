"""Test SimHash fingerprints against a reference implementation, and their groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from muster.llm.hamming_groups import group_by_fingerprint, find_spanning_edges
from muster.llm.queries import fingerprint_groups
from muster.operators.small import create_local_df
from tests.builders import rows, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_passthrough_columns,
    documents,
    split_lowercase_words,
    generate_text,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        words[start : start + 4]
        for start in range(min(len(words), max(len(words) - 3, 1)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return sum(
        1 << 63 - position
        for position, bits in enumerate(zip(*bit_strings))
        if 2 * bits.count("1") > len(bit_strings)
    )


def find_reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def compute_groups_brute_force(input_rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text, *_ in input_rows
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    member_ids = [
        [
            other_id
            for other_id, other_value in doc_fingerprints
            if other_value in components[value]
        ]
        for _, value in doc_fingerprints
    ]
    return [
        (*row, min(set(ids) - {None}, default=None), len(ids))
        for row, ids in zip(doc_fingerprints, member_ids)
    ]


@pytest.mark.parametrize(
    "radius, tile_size", [(4, 10_000), (4, 8), (0, 8), (1, 8), (7, 30)]
)
def test_spanning_edges_produce_same_components_as_all_pairs_within_radius(
    spark, radius, tile_size
):
    rng = random.Random(radius)

    def flip_random_bits(value: int, n_bits: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    boundary_neighbours = [
        flip_random_bits(centre, radius + n % 2) for n, centre in enumerate(centres)
    ]
    one_bit_neighbours = [
        centre ^ 1 << bit for bit, centre in enumerate(centres[1:128:2])
    ]
    dense_cluster = [flip_random_bits(centres[0], 5, range(30, 64)) for _ in range(250)]
    fingerprints = {
        value - (value >> 63 << 64)
        for value in [
            *centres,
            *boundary_neighbours,
            *one_bit_neighbours,
            *dense_cluster,
            0,
            2**63,
        ]
    }

    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        edges = rows(find_spanning_edges(fingerprints_df, radius, tile_size))
    assert find_reference_components(fingerprints, edges) == find_reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_groups_duplicates_near_duplicates_and_edge_case_rows(spark):
    long_text = generate_text(1, 2_000)
    input_rows = [
        (3, long_text),
        (2, long_text.upper()),
        *((10 + n, f"{long_text} {generate_text(n, 6 * n)}") for n in range(12)),
        *EDGE_CASE_ROWS,
    ]
    input_rows += [
        *((30 + n, generate_text(n, n)) for n in range(1, 7)),
        (40, "again " * 300),
        (41, "É"),
        (42, "é"),
    ]
    actual = rows(
        group_by_fingerprint(
            add_passthrough_columns(documents(spark, input_rows), "fingerprint", "kept")
        )
    )
    assert Counter(
        (doc_id, value % 2**64, *group) for doc_id, value, *group, _ in actual
    ) == Counter(compute_groups_brute_force(input_rows))
    assert all(
        is_kept == (doc_id is not None and doc_id == min_doc_id)
        for doc_id, _, min_doc_id, _, is_kept in actual
    )
    assert len({value for _, value, min_doc_id, *_ in actual if min_doc_id == 2}) > 2


def test_groups_match_brute_force_on_full_table(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = compute_groups_brute_force(
        [tuple(row.values()) for row in table.to_pylist()]
    )
    actual = rows(
        fingerprint_groups(spark, sample_dir), "doc_id", "fingerprint", "component_id"
    )
    assert actual == sorted(
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id, _ in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(group_by_fingerprint(documents(spark, []))) == []
