"""Tests for the predefined queries on full tables, checked against pure Python references."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from muster.llm import queries
from tests.builders import rows
from tests.llm.corpus import split_lowercase_words
from tests.llm.test_credentials import find_strong_spans_brute_force
from tests.llm.test_mixing import assert_mix_matches_quotas
from tests.llm.test_near_duplicates import (
    find_reference_components,
    build_shingles,
    find_similar_pairs,
)


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


def test_credential_spans_counts_and_hashes_strong_matches(spark, sample_dir, docs):
    def compute_expected(text: str) -> tuple:
        spans = find_strong_spans_brute_force(text, with_names=True)
        kind_counts = Counter(kind for kind, *_ in spans)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        return (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result_rows = rows(
        queries.credential_spans(spark, sample_dir),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert result_rows == [
        (doc["doc_id"], *compute_expected(doc["text"])) for doc in docs
    ] and any(row[1] for row in result_rows)


def test_source_mix_weights_sources_by_square_root_of_size(spark, sample_dir, docs):
    block_counts = {
        source: math.ceil(size / 4)
        for source, size in Counter(doc["source"] for doc in docs).items()
    }
    scale_factor = sum(block_counts.values()) / sum(
        map(math.sqrt, block_counts.values())
    )
    quotas = {
        source: min(size, round(scale_factor * math.sqrt(size)))
        for source, size in block_counts.items()
    }
    assert_mix_matches_quotas(
        queries.source_mix(spark, sample_dir).toArrow().to_pylist(), quotas
    )


def test_cross_site_lines_removes_lines_shared_by_at_least_five_sources(
    spark, sample_dir, docs
):
    sources_by_line = defaultdict(set)
    for doc in docs:
        for line in filter(None, map(str.strip, doc["text"].split("\n"))):
            sources_by_line[line].add(doc["source"])
    expected = [
        "\n".join(
            line
            for line in doc["text"].split("\n")
            if len(sources_by_line[line.strip()]) < 5
        )
        for doc in docs
    ]
    assert [
        text
        for _, text in rows(
            queries.cross_site_lines(spark, sample_dir), "doc_id", "clean_text"
        )
    ] == expected


def test_page_texts_extracts_article_text(spark, sample_dir):
    pages = (
        pq.read_table(f"{sample_dir}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    for page, (_, text, n_chars) in zip(
        pages, rows(queries.page_texts(spark, sample_dir).drop("url")), strict=True
    ):
        article = html.unescape(
            re.sub("<[^>]*>", "", re.search("(?s)<article>(.*)</article>", page)[1])
        )
        assert "".join(text.split()) == "".join(article.split()) and n_chars == len(
            text
        )


def test_class_model_fits_training_split_and_beats_unigram_baseline_on_holdout(
    spark, sample_dir, docs
):
    tokens_by_doc = {
        doc["doc_id"]: [*split_lowercase_words(doc["text"]), None] for doc in docs
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total_tokens = train_counts.total()
    smoothed_total = total_tokens + 0.1 * (len(train_counts) + 1)

    result_rows = queries.class_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result_rows) == list(tokens_by_doc)
    for row in result_rows:
        token_counts = [train_counts[token] for token in tokens_by_doc[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            len(token_counts) - token_counts.count(0),
            total_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts)
        )
    assert sum(
        row.score > row.base_score for row in result_rows if row.held_out
    ) > 0.9 * len(held_out_ids)


def test_near_duplicate_groups_match_brute_force(spark, sample_dir, docs):
    shingle_sets = [build_shingles(doc["text"]) for doc in docs]
    min_ids = [
        docs[min(component)]["doc_id"]
        for component in find_reference_components(
            len(docs), find_similar_pairs(shingle_sets)
        )
    ]
    expected = [
        (doc["doc_id"], len(shingles), min_id, doc["doc_id"] == min_id)
        for doc, shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]
    assert (
        rows(queries.near_duplicate_groups(spark, sample_dir).drop("component_size"))
        == expected
    )
