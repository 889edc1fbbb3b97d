"""Tests for SimHash fingerprints and block tables, checked against brute-force references."""

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when, xxhash64

from muster.llm import block_tables
from muster.llm.simhash import (
    RADIUS,
    compare_revisions,
    link_fingerprints,
    find_near_pairs,
    simhash,
)
from muster.operators.small import create_local_df
from tests.builders import evaluate_column_function, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_passthrough_columns,
    collect_and_check_passthrough,
    documents,
    generate_text,
    split_words,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_simhash_matches_weighted_bitwise_majority(spark):
    texts = [
        generate_text(n, n)
        for n in (1, 2, 3, 4, 5, 6, 127, 128, 129, 130, 131, 132, 256, 259)
    ]
    texts += [
        "Again " * 700 + generate_text(0, 30),
        *(text for _, text, _ in EDGE_CASE_ROWS),
    ]
    terms = []
    for text_index, text in enumerate(texts):
        words = split_words(text and text.lower())
        terms += [
            (text_index, words[start : start + 2])
            for start in range(min(len(words), max(len(words) - 1, 1)))
        ]
    hashed_df = create_local_df(spark, terms, "number int, term array<string>").select(
        "number", xxhash64("term").alias("x")
    )
    hashes_by_text = defaultdict(list)
    for text_index, term_hash in rows(hashed_df):
        hashes_by_text[text_index].append(term_hash)

    def compute_reference_simhash(term_hashes: list[int]) -> int:
        return signed(
            sum(
                1 << bit
                for bit in range(64)
                if sum(1 if x >> bit & 1 else -1 for x in term_hashes) > 0
            )
        )

    assert evaluate_column_function(spark, simhash, texts) == [
        compute_reference_simhash(hashes_by_text[text_index])
        for text_index in range(len(texts))
    ]


@pytest.mark.parametrize("radius, tile_size", [(0, 1), (3, 40), (5, 1_000)])
def test_block_tables_find_exactly_the_pairs_within_hamming_radius(
    spark, radius, tile_size
):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(20)]
    perturbed = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for centre in centres
        for n in range(8)
    ]
    dense_cluster = [
        centres[0] ^ sum(1 << bit for bit in rng.sample(range(64), 2))
        for _ in range(120)
    ]
    fingerprints = sorted(set(map(signed, perturbed + dense_cluster)))

    pairs_df = find_near_pairs(
        create_local_df(
            spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        radius,
        tile_size,
    )
    assert rows(pairs_df) == [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]


@pytest.mark.parametrize("key_blocks", [1, 2, 3])
def test_link_counts_with_dense_cluster_match_brute_force_for_each_key_length(
    spark, monkeypatch, key_blocks
):
    rng = random.Random(key_blocks)

    def flip_random_bits(fingerprint: int, bits: int) -> int:
        return signed(
            fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), bits))
        )

    centres = [rng.getrandbits(64) for _ in range(200)]
    boundary_fingerprints = [
        flip_random_bits(centre, bits)
        for n, centre in enumerate(centres)
        for bits in (0, RADIUS + n % 2)
    ]
    fingerprints = boundary_fingerprints + [
        flip_random_bits(centres[0], n % 7) for n in range(700)
    ]
    monkeypatch.setattr(block_tables, "key_blocks_for", lambda *_: key_blocks)
    result_df = link_fingerprints(
        create_local_df(
            spark, enumerate(fingerprints), "doc_id long, fingerprint long"
        ),
        tile_size=50,
    )
    expected_counts = [
        sum(hamming_distance(fingerprint, other) <= RADIUS for other in fingerprints)
        - 1
        for fingerprint in fingerprints
    ]
    assert rows(result_df, "doc_id", "n_links") == list(enumerate(expected_counts))


def test_key_length_grows_with_fingerprint_count():
    assert [
        block_tables.key_blocks_for(count, 3) for count in (0, 10**6, 10**9, 10**11)
    ] == [1, 1, 2, 3]
    assert len(block_tables.build_block_tables(3, 3)) == 20


def test_compare_revisions_scores_edited_and_unrelated_texts(spark):
    texts = [generate_text(1, 300), generate_text(2, 300), None, ""]
    edited_texts = [f"{texts[0]} More.", texts[0], "word", None]
    input_rows = zip([1, 2, None, 4], texts, edited_texts, texts[1:] + texts[:1])
    input_df = create_local_df(
        spark,
        input_rows,
        "doc_id long, text string, edited_text string, next_text string",
    )
    rows_by_id = {
        row.doc_id: row
        for row in compare_revisions(
            add_passthrough_columns(input_df, "fingerprint")
        ).collect()
    }
    assert (
        rows_by_id[1].near_edited
        > 0.9
        > 0.7
        > rows_by_id[1].near_next
        == rows_by_id[2].near_edited
    )
    assert rows_by_id[2].edited_fingerprint == rows_by_id[1].fingerprint and rows_by_id[
        1
    ].n_chars == len(texts[0])
    assert (
        rows_by_id[None].near_next,
        rows_by_id[None].class_id,
        rows_by_id[None].n_links,
    ) == (1, 4, 1)
    assert (rows_by_id[4].fingerprint, rows_by_id[4].edited_sha256) == (
        "0" * 16,
        hashlib.sha256().hexdigest(),
    )


def test_counts_links_for_duplicates_near_duplicates_and_edge_cases(spark):
    long_text = generate_text(1, 3_000)
    input_rows = [
        (3, long_text),
        (2, long_text.upper()),
        *((10 + n, f"{long_text} {generate_text(n, 8)}") for n in range(6)),
        *EDGE_CASE_ROWS,
    ]
    fingerprint = when(~col("doc_id").eqNullSafe(902), simhash("text"))
    docs_df = add_passthrough_columns(
        documents(spark, input_rows), "n_links"
    ).withColumn("fingerprint", fingerprint)

    result_rows = collect_and_check_passthrough(link_fingerprints(docs_df))
    fingerprinted_rows = [row for row in result_rows if row["fingerprint"] is not None]
    assert [
        (row["class_id"], row["n_links"])
        for row in result_rows
        if row not in fingerprinted_rows
    ] == [(None, 0)]
    assert (
        len(result_rows) == len(input_rows)
        and max(row["n_links"] for row in result_rows) > 3
    )
    for row in fingerprinted_rows:
        distances = [
            (
                hamming_distance(row["fingerprint"], other["fingerprint"]),
                other["doc_id"],
            )
            for other in fingerprinted_rows
        ]
        assert (
            row["n_links"] == sum(distance <= RADIUS for distance, _ in distances) - 1
        )
        assert row["class_id"] == min(
            (
                doc_id
                for distance, doc_id in distances
                if distance == 0 and doc_id is not None
            ),
            default=None,
        )


def test_links_near_duplicates_but_not_unrelated_texts(spark):
    input_rows = []
    for n in range(20):
        words = split_words(generate_text(n, 400))
        # Every 40th word is changed, which leaves just over three quarters of all five-word shingles in common.
        edited_words = [
            f"edit{index}" if index % 40 == 20 else word
            for index, word in enumerate(words)
        ]
        input_rows += [(n, " ".join(words)), (100 + n, " ".join(edited_words))]
    result_df = link_fingerprints(
        documents(spark, input_rows).withColumn("fingerprint", simhash("text")),
        radius=12,
    )
    assert rows(result_df.select("n_links")) == [(1,)] * 40


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            link_fingerprints(
                documents(spark, []).withColumn("fingerprint", simhash("text"))
            )
        )
        == []
    )
