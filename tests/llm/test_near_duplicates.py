"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from muster.llm import lsh_forest
from muster.llm.components import label_components, find_roots
from muster.llm.crowds import find_remaining_edges
from muster.llm.minhash import compute_shingle_sets, compute_signatures
from muster.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from muster.operators.small import create_local_df
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_passthrough_columns,
    collect_and_check_passthrough,
    documents,
    split_lowercase_words,
    generate_text,
)


def build_shingles(text: str | None) -> set[tuple]:
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(min(len(words), max(len(words) - 4, 1)))
    }


def find_reference_components(num_nodes: int, edges) -> list[set[int]]:
    """Return the connected component of each node, indexed by node ID."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def find_similar_pairs(shingle_sets: list[set]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b))
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def test_components_match_brute_force_on_dense_clusters_chains_ties_and_edge_cases(
    spark,
):
    rng = random.Random(0)
    original = generate_text(1, 120)
    omitted_original = generate_text(2, 150)
    shared_prefix = generate_text(3, 60)
    long_text_words = generate_text(4, 400).split()
    texts = [
        original,
        *[original.upper()] * 30,
        *(apply_random_edits(original, 1 + n % 6, rng) for n in range(120)),
    ]
    texts += [apply_random_edits(omitted_original, 2 + n % 3, rng) for n in range(100)]
    texts += [f"{shared_prefix} {generate_text(100 + n, 25)}" for n in range(60)]
    texts += [
        " ".join(long_text_words[start : start + 104]) for start in range(0, 280, 14)
    ]
    texts += [
        generate_text(5, 44),
        generate_text(5, 34),
        generate_text(6, 45),
        generate_text(6, 34),
    ]
    texts += ["a b", "A\n\tb", "a b c", "É", "é", "a " * 9, "a a a a a"]
    input_rows = [
        *zip(rng.sample(range(800), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, original),
        (906, original),
    ]

    result_rows = collect_and_check_passthrough(
        group_near_duplicates(
            add_passthrough_columns(
                documents(spark, input_rows), "kept", "Component_Id"
            )
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == Counter(
        row[:2] for row in input_rows
    )
    shingle_sets = [build_shingles(row["text"]) for row in result_rows]
    for row, shingles, component in zip(
        result_rows,
        shingle_sets,
        find_reference_components(len(result_rows), find_similar_pairs(shingle_sets)),
    ):
        min_id = min(
            {result_rows[member]["doc_id"] for member in component} - {None},
            default=None,
        )
        assert (row["n_shingles"], row["component_id"], row["component_size"]) == (
            len(shingles),
            min_id,
            len(component),
        )
        assert row["kept"] == (min_id is not None and row["doc_id"] == min_id)


def test_deduplication_keeps_min_id_per_component_and_shuffles_text_once(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    null_id_text = generate_text(3, 80)
    input_rows = [
        (7, text_a),
        (-3, f"{text_a} more"),
        (-3, f"{text_a} more"),
        (None, text_a),
        (5, text_b),
        (5, text_b.upper()),
    ]
    input_rows += [
        (None, null_id_text),
        (None, null_id_text),
        (8, " "),
        (8, " "),
        (9, None),
    ]

    deduplicated_df = drop_near_duplicates(
        add_passthrough_columns(documents(spark, input_rows), "identity", "key")
    )
    assert rows(deduplicated_df, "doc_id") == [None, -3, 5, 8, 8, 9]
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )


def test_exact_search_finds_remaining_edges_across_tiles(spark):
    rng = random.Random(1)
    shingle_sets = [
        {*rng.sample(range(40), rng.randrange(22, 36)), 100 + n} for n in range(90)
    ]
    expected = find_reference_components(
        len(shingle_sets), find_similar_pairs(shingle_sets)
    )
    known_components = find_reference_components(
        len(shingle_sets), find_similar_pairs(shingle_sets)[:10]
    )
    assert (
        2
        < len({min(component) for component in expected})
        < len({min(component) for component in known_components})
    )

    nodes = [
        (
            n,
            sorted(shingles),
            min(known_components[n]) if len(known_components[n]) > 1 else None,
        )
        for n, shingles in enumerate(shingle_sets)
    ]
    edges_df = find_remaining_edges(
        create_local_df(
            spark, nodes, "node long, shingles array<long>, component long"
        ),
        75,
        300,
    )
    assert (
        find_reference_components(
            len(shingle_sets), rows(edges_df) + find_similar_pairs(shingle_sets)[:10]
        )
        == expected
    )


def test_lsh_forest_deepens_only_in_dense_clusters_and_limits_candidates(spark):
    rng = random.Random(2)
    original = generate_text(1, 200)
    texts = [
        original,
        *(apply_random_edits(original, 3, rng) for _ in range(300)),
        generate_text(2, 100),
        generate_text(2, 95),
        generate_text(3, 100),
    ]
    forest = pa.table(
        {
            "node": np.arange(len(texts)),
            **lsh_forest.compute_tree_paths(compute_shingle_sets(pa.array(texts))),
        }
    )

    neighbourhoods_df = lsh_forest.find_neighbourhoods(spark.createDataFrame(forest))
    max_depths = dict(
        rows(neighbourhoods_df.selectExpr("node", "array_max(crowds.depth) AS depth"))
    )
    assert (
        max_depths[0] > lsh_forest.MAX_DEPTH
        and (max_depths[301] or 0) <= lsh_forest.REGION_DEPTH + 1
    )
    pairs = rows(lsh_forest.generate_candidate_pairs(neighbourhoods_df))
    assert [pair for pair in pairs if pair[1] > 300] == [(301, 302)]
    assert sum(a == 0 for a, _ in pairs) > 0.9 * 300 and len(pairs) < 10 * len(texts)


def test_minhash_signatures_estimate_jaccard_similarity():
    words = generate_text(1, 100_004).split()
    full_signature, prefix_signature = compute_signatures(
        compute_shingle_sets(pa.array([" ".join(words), " ".join(words[:75_004])])),
        1_000,
    )
    assert np.mean(full_signature == prefix_signature) == pytest.approx(0.75, abs=0.05)


@pytest.mark.parametrize("links_at_a_time", [1, 100])
def test_components_are_independent_of_edges_per_task(spark, links_at_a_time):
    chain_edges = [(n, n + 1) for n in range(10, 22)]
    star_edges = [(-7, n) for n in range(100, 400)]
    edges_df = create_local_df(
        spark,
        [(5, 3), (3, 4), (1, 2), (4, 5), *chain_edges, *star_edges],
        "a long, b long",
    )
    labels = dict(rows(label_components(edges_df.repartition(3), links_at_a_time)))
    members = [
        sorted(node for node in labels if labels[node] == component)
        for component in set(labels.values())
    ]
    assert sorted(members) == [
        [-7, *range(100, 400)],
        [1, 2],
        [3, 4, 5],
        list(range(10, 23)),
    ]
    assert all(labels[component] == component for component in labels.values())


def test_roots_are_the_smallest_reachable_nodes():
    a, b = np.random.default_rng(0).integers(0, 2_000, (2, 1_200))
    components = find_reference_components(2_000, zip(a, b))
    assert all(root == min(components[node]) for node, root in zip(*find_roots(a, b)))


def test_empty_input_returns_no_rows(spark):
    assert rows(group_near_duplicates(documents(spark, []))) == []
