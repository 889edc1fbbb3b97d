"""Tests for top-k search, checked against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from muster.crosscheck import build_crosscheck_sql
from muster.llm.queries import benchmark_matches
from muster.llm.search import (
    CorpusStats,
    TopKAccumulator,
    Query,
    SearchSizing,
    SketchedTexts,
    search,
)
from muster.operators.small import create_local_df
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_passthrough_columns,
    documents,
    generate_text,
)


def tokenize_terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def generate_skewed_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"T{int(rng.paretovariate(0.4))}{rng.choice(['', ',', '_é'])}"
        for _ in range(n_words)
    )


def search_brute_force(
    doc_rows: list[tuple], query_rows: list[tuple], k: int
) -> Counter:
    doc_term_counts = [
        (doc_id, term_counts)
        for doc_id, text, *_ in doc_rows
        if (term_counts := Counter(tokenize_terms(text)))
    ]
    total_terms = sum(term_counts.total() for _, term_counts in doc_term_counts)
    doc_freq = Counter(
        term for _, term_counts in doc_term_counts for term in term_counts
    )

    def score_document(term_counts: Counter, query_terms: set) -> int:
        length_norm = (
            50 + 50 * term_counts.total() * len(doc_term_counts) // total_terms
        )
        idf_weights = {
            term: math.floor(
                1000
                * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            weight
            * (
                10**9
                * term_counts[term]
                // (1000 * term_counts[term] + 20 * length_norm)
            )
            for term, weight in idf_weights.items()
        )

    matches = Counter()
    for item_id, text in query_rows:
        query_terms = set(tokenize_terms(text))
        ranked = sorted(
            (
                -score_document(term_counts, query_terms & term_counts.keys()),
                doc_id is not None,
                doc_id or 0,
            )
            for doc_id, term_counts in doc_term_counts
        )
        for rank, (neg_score, has_id, doc_id) in enumerate(ranked[:k], start=1):
            matches[item_id, rank, doc_id if has_id else None, -neg_score] += (
                neg_score < 0
            )
    return +matches


def create_queries_df(spark, query_rows: list[tuple]):
    return create_local_df(spark, query_rows, "item_id long, text string")


@pytest.mark.parametrize(
    "sizing",
    [SearchSizing(), SearchSizing(8, 7, 6)],
    ids=["default", "crowded sketches in several blocks"],
)
def test_top_k_results_match_brute_force(spark, sizing):
    tied_rows = [
        (doc_id, "Tied twins, TIED.") for doc_id in [None, *range(600, 570, -1)]
    ]
    doc_rows = [
        *((n, generate_skewed_text(n, 1 + n % 90)) for n in range(400)),
        *tied_rows,
        *EDGE_CASE_ROWS,
    ]
    query_rows = [
        *((n, generate_skewed_text(-n, 12)) for n in range(1, 8)),
        (8, "tied"),
        (8, "tied"),
        (None, "É é 😀 x"),
        (9, None),
    ]
    query_rows += [
        (10, "?!"),
        (11, "unheard"),
        (12, generate_text(909, 3_000) + " " + generate_text(905, 5)),
    ]

    docs_df = add_passthrough_columns(documents(spark, doc_rows), "score").repartition(
        3
    )
    result_df = search(
        docs_df,
        add_passthrough_columns(create_queries_df(spark, query_rows), "score", "query"),
        7,
        sizing,
    )
    assert Counter(
        rows(result_df, "item_id", "rank", "doc_id", "score")
    ) == search_brute_force(doc_rows, query_rows, 7)
    assert set(rows(result_df, "row", "query")) == {("mine", "mine")}


def test_score_upper_bounds_hold_and_prune_most_documents():
    texts = pa.array([generate_skewed_text(n, 80) for n in range(2_000)])
    vocabulary = pa.array(["t30", "t77", "t150", "absent"])
    query = Query(np.arange(4), np.array([9, 40, 70, 90]))
    doc_indices = np.arange(len(texts))
    for width in (4, 4096):
        sketches = SketchedTexts(texts, CorpusStats(2_000, 200_000), vocabulary, width)
        assert all(sketches.bounds(query) >= sketches.scores(query, doc_indices))

    top_k = TopKAccumulator(query, 10)
    assert (
        top_k.challenge(sketches, np.column_stack([doc_indices >= 0, doc_indices]))
        < 100
    )
    assert (
        top_k.best[:, 0].tolist()
        == sorted(sketches.scores(query, doc_indices))[:-11:-1]
    )


def test_empty_documents_or_queries_return_no_rows(spark):
    assert (
        rows(search(documents(spark, []), create_queries_df(spark, [(1, "word")])))
        == []
    )
    assert (
        rows(
            search(
                documents(spark, [(1, "word"), (2, None)]), create_queries_df(spark, [])
            )
        )
        == []
    )


def test_benchmark_matches_agree_with_duckdb(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(build_crosscheck_sql("benchmark_matches")).fetchall()
    assert rows(benchmark_matches(spark, sample_dir)) == sorted(expected) != []
