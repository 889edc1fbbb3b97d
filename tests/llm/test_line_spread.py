"""Test cross-site line detection and removal against exact counts."""

import random
from collections import defaultdict

import pytest

from muster.llm.line_spread import remove_cross_site_lines, find_cross_site_lines
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_passthrough_columns,
    collect_and_check_passthrough,
    documents,
)


def split_lines(text: str | None) -> list[str]:
    return [] if text is None else text.split("\n")


@pytest.mark.parametrize("keep_first", [False, True])
def test_removal_matches_brute_force_on_random_and_edge_case_rows(spark, keep_first):
    rng = random.Random(0)
    line_pool = [*(f"line {n}" for n in range(90)), " line 1\r", "", "  "]
    sites = ["a", "b", "c", "d", "", None]
    random_rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(8))), rng.choice(sites))
        for n in range(100)
    ]
    single_site_rows = [(200 + n, "only ever here", "a") for n in range(50)]
    input_rows = [
        *random_rows,
        *random_rows[:5],
        *single_site_rows,
        *EDGE_CASE_ROWS,
        (None, "\n".join(line_pool * 300), None),
    ]

    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, site in input_rows:
        for line in filter(None, map(str.strip, split_lines(text))):
            sites_by_line[line] |= {site} - {None}
            doc_ids_by_line[line] |= {doc_id} - {None}

    docs_df = add_passthrough_columns(documents(spark, input_rows), "clean_text")
    actual = collect_and_check_passthrough(
        remove_cross_site_lines(docs_df, min_sites=3, keep_first=keep_first)
    )
    assert len(actual) == len(input_rows) and any(row["n_removed"] for row in actual)
    for row in actual:
        input_lines = split_lines(row["text"])
        retained_lines = [
            x
            for x in input_lines
            if len(sites_by_line[x.strip()]) < 3
            or keep_first
            and row["doc_id"] == min(doc_ids_by_line[x.strip()])
        ]
        assert row["clean_text"] == (
            None if row["text"] is None else "\n".join(retained_lines)
        )
        assert (row["n_lines"], row["n_removed"]) == (
            len(input_lines),
            len(input_lines) - len(retained_lines),
        )


def test_threshold_is_exact_despite_sketch_estimation_error(spark):
    occurrences_df = spark.range(1, 801).selectExpr(
        "struct(id) AS doc",
        "id AS line",
        "explode(transform(sequence(1, id), n -> concat(id, '-', n))) AS site",
    )
    assert rows(
        find_cross_site_lines(occurrences_df, min_sites=300, sketch_bits=7), "line"
    ) == list(range(300, 801))


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_cross_site_lines(documents(spark, []))) == []
