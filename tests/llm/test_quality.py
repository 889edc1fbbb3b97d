"""Tests for line-level quality rules and document metrics, checked against brute-force references."""

import random
import re
from collections import Counter

from muster.llm.quality import QualityRules, apply_quality_rules
from muster.llm.queries import quality_verdicts
from muster.llm.tables import read_table
from tests.builders import get_executed_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_passthrough_columns,
    collect_and_check_passthrough,
    documents,
    generate_text,
    split_words,
)


def compute_metrics_brute_force(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "a",
        "\n",
        "\r\n",
        "#",
        "<é>",
        "\t",
        "\N{LINE SEPARATOR}",
        "\x85",
    ]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(120)))) for n in range(400)
    ]
    input_rows = [*random_rows, *EDGE_CASE_ROWS, (910, "again " * 30_000)]

    result_rows = collect_and_check_passthrough(
        apply_quality_rules(
            add_passthrough_columns(documents(spark, input_rows), "kept", "N_Words")
        )
    )
    assert len(result_rows) == len(input_rows)
    for row in result_rows:
        expected = compute_metrics_brute_force(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert not (row["base_failed"] and row["kept"])


def test_removes_failing_lines_and_rejects_documents_that_lose_most_text(spark):
    body = [
        generate_text(1, 60),
        "",
        "She asked: “Why?” and went on without an end",
        "Costs rose by 5% to $7.",
        "好。",
    ]
    boilerplate = [
        "Home | News | Sport | Contact.",
        "Read more...",
        "© 2026 Example. All rights reserved.",
    ]
    boilerplate += ["no sentence here", "BUY!!! NOW!!! $$$ ###."]
    input_rows = [
        (1, "\n".join(boilerplate[:2] + body + boilerplate[2:])),
        (2, "\n".join([*boilerplate, "Only this is left."])),
    ]

    result_df = apply_quality_rules(documents(spark, input_rows))
    assert rows(
        result_df,
        "kept",
        "clean_text",
        "n_boilerplate_lines",
        "n_navigation_lines",
        "n_punctuation_lines",
    ) == [
        (False, "Only this is left.", 1, 2, 2),
        (True, "\n".join(body), 1, 2, 2),
    ]


def test_line_rules_match_python_reference(spark):
    def passes_line_rules(line: str) -> bool:
        is_boilerplate = len(line) <= 200 and "privacy policy" in line.lower()
        is_navigation = re.findall(r"\w+", line) == ["Home"] or line.count("|") >= max(
            2, len(line) / 30 - 1
        )
        is_noisy = line.count("#") > max(2, 0.08 * len(line))
        return not line.strip() or (
            ". " in f"{line} " and not (is_boilerplate or is_navigation or is_noisy)
        )

    rng = random.Random(1)
    fragment_weights = {
        "some words ": 9,
        ". ": 3,
        "| ": 2,
        "##": 2,
        "Home ": 1,
        "Privacy Policy ": 1,
        "x" * 90: 1,
        "\n": 2,
    }
    texts = [
        "".join(
            rng.choices(
                list(fragment_weights),
                list(fragment_weights.values()),
                k=rng.randrange(60),
            )
        )
        for _ in range(300)
    ]
    result_df = apply_quality_rules(
        documents(spark, list(enumerate(texts))), QualityRules(max_repeat_percent=100)
    )
    for text, (_, clean_text, is_kept) in zip(
        texts, rows(result_df, "doc_id", "clean_text", "kept"), strict=True
    ):
        assert clean_text == "\n".join(filter(passes_line_rules, text.split("\n")))
        original_chars, remaining_chars = (
            len("".join(split_words(version))) for version in (text, clean_text)
        )
        assert is_kept == (
            len(split_words(text)) >= 10 and 2 * remaining_chars >= original_chars
        )


def test_keeps_documents_exactly_at_threshold(spark):
    half_removed = "a b c d e f g h i.\n" + "x" * 10
    fifth_repeated = f"a b c d e {generate_text(1, 40)} a b c d e"
    input_rows = [
        (1, half_removed),
        (2, half_removed + "x"),
        (3, fifth_repeated),
        (4, fifth_repeated.replace(". ", ".", 1)),
    ]
    assert rows(
        apply_quality_rules(documents(spark, input_rows)).where("kept"), "doc_id"
    ) == [1, 3]


def test_line_rules_match_labels_without_python_udfs_or_shuffles(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert not any(
        operator in get_executed_plan(verdicts_df)
        for operator in ("Python", "Exchange")
    )
    labelled_df = verdicts_df.where("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(rows(labelled_df, "quality", "kept"))
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(apply_quality_rules(documents(spark, []))) == []
