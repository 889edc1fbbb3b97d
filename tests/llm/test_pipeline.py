"""End-to-end tests for the corpus pipeline, plus edge-case tests for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from muster.llm.bpe import decode, load_vocabulary
from muster.llm.mixing import BLOCK_ROWS
from muster.llm.queries import source_mix
from tests.builders import rows, settings
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_ROWS,
    add_passthrough_columns,
    documents,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_IDS = [None, None, -908, 901, 902, 903, 905, 905, 906, 906, 909]


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    sources = list("bcdefg")
    clean_texts = {n: generate_text(n, 60) for n in range(24)}
    input_rows = [
        (
            n,
            f"Home | News | Sport\n{clean_texts[n]}\nThanks for reading.",
            sources[n % 6],
        )
        for n in clean_texts
    ]
    input_rows += [
        (30 + n, generate_text(30, 60), source) for n, source in enumerate(sources)
    ]
    input_rows += [
        (40, "Too short.", "b"),
        (41, "spam " * 50, "b"),
        (42, clean_texts[5] + " More.", "b"),
    ]
    input_rows += [(100 + n, generate_text(100 + n, 20), "large") for n in range(144)]
    documents(spark, input_rows).write.parquet(str(tmp_path / "documents.parquet"))

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_texts = dict(
        rows(
            tokens_df.select(
                "doc_id", decode("token_ids", load_vocabulary()).alias("text")
            )
        )
    )
    expected = {
        **clean_texts,
        0: f"{clean_texts[0]}\nThanks for reading.",
        30: generate_text(30, 60),
    }
    assert {
        doc_id: text for doc_id, text in decoded_texts.items() if doc_id < 100
    } == expected
    assert all(rows(tokens_df, "lossless"))
    # The large source has 36 of the 43 blocks; square-root weighting gives it a quota of 21.
    assert sum(doc_id >= 100 for doc_id in decoded_texts) == 21 * 4


def test_multi_file_output_matches_scheduled_mix(spark, tmp_path):
    sizes = {"large": 400, "medium": 90, "small": 21, None: 6}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    input_rows = [(n, generate_text(n, 12), source) for n, source in enumerate(sources)]
    documents(spark, input_rows).repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        tokens_df = corpus_pipeline.run(spark, str(tmp_path))

    scheduled_df = source_mix(spark, str(tmp_path)).where("in_mix")
    assert len(tokens_df.inputFiles()) > 1 and rows(
        tokens_df, "position", "doc_id"
    ) == rows(scheduled_df, "position", "doc_id")
    order = list(
        {
            position // BLOCK_ROWS: source
            for position, source in rows(tokens_df, "position", "source")
        }.values()
    )
    for source, num_blocks in Counter(order).items():
        assert all(
            abs(order[:num_slots].count(source) - num_blocks * num_slots / len(order))
            < 1
            for num_slots in range(len(order))
        )


def test_line_dedup_keeps_one_full_copy_of_mirrored_documents(spark):
    article = "\n".join(generate_text(n, 40) for n in range(10))
    mirrors_df = documents(
        spark,
        [
            (n, f"{article}\nSeen at {source}.", source)
            for n, source in enumerate("abcdef")
        ],
    )
    assert rows(STAGES["line_dedup"](spark, mirrors_df, ""), "doc_id", "text") == [
        (0, f"{article}\nSeen at a.")
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [None, 905, 905, 906, 906, 909]),
        ("line_dedup", EDGE_CASE_IDS),
        ("near_dedup", [None, None, -908, 901, 902, 903, 905, 906, 906, 909]),
        ("source_mixing", EDGE_CASE_IDS),
        ("bpe_encoding", EDGE_CASE_IDS),
    ],
)
def test_stage_handles_edge_cases_and_extra_columns(spark, name, kept):
    result_df = STAGES[name](
        spark,
        add_passthrough_columns(
            documents(spark, EDGE_CASE_ROWS), "kept", "clean_text", "in_mix", "n_tokens"
        ),
        "",
    )
    assert rows(result_df, "doc_id") == kept
    assert result_df.columns == COLUMNS or name == "bpe_encoding"


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, name):
    assert rows(STAGES[name](spark, documents(spark, []), "")) == []
