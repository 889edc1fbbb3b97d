"""Test the class-based language model: clustering on a synthetic grammar, and scoring against reference counts."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from muster.llm.class_model import END, ENDING, OTHER, Training, score, train, unit_name
from muster.llm.exchange import PARTS, ContextProfiles
from muster.llm.tallies import Tally, unpack_tallies
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_passthrough_columns,
    documents,
    split_lowercase_words,
)

PARTS_OF_SPEECH = [
    [f"{pos}{letter}" for letter in "abcdefg"] for pos in ("det", "noun", "verb")
]
SMALL_TRAINING_CONFIG = Training(n_classes=6, sweeps=2, min_count=10, max_listed=30)


def generate_sentences(seed: int, n_sentences: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(n_sentences) for words in PARTS_OF_SPEECH
    ).capitalize()


TRAINING_ROWS = [*((n, generate_sentences(n, 20)) for n in range(60)), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def model(spark):
    return train(
        add_passthrough_columns(documents(spark, TRAINING_ROWS)), SMALL_TRAINING_CONFIG
    )


def map_words_to_units(unit_names, words: list[str]) -> list[str]:
    return [
        next(
            name
            for name in (unit_name(word), ENDING + word[-2:], OTHER)
            if name in unit_names
        )
        for word in words
    ]


def map_words_to_classes(model, words: list[str]) -> list[int]:
    classes = dict(rows(model.unit_classes()))
    return [classes[name] for name in map_words_to_units(classes, words)]


def test_gains_match_log_likelihood_differences():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 12, 500)
    classes = rng.integers(0, 4, 12)

    def count_class_bigrams(classes: np.ndarray) -> np.ndarray:
        return (
            np.bincount(classes[np.roll(tokens, 1)] * 4 + classes[tokens], minlength=16)
            .reshape(4, 4)
            .astype(float)
        )

    def compute_log_likelihood(unit: int, word_class: int) -> float:
        counts = count_class_bigrams(
            np.where(np.arange(12) == unit, word_class, classes)
        )
        return sum(n * math.log(n) for n in counts.flat if n) - 2 * sum(
            n * math.log(n) for n in counts.sum(1) if n
        )

    def build_context_profile(unit: int) -> tuple:
        before = np.roll(tokens, 1)[tokens == unit]
        after = np.roll(tokens, -1)[tokens == unit]
        return *(
            np.bincount(classes[context[context != unit]], minlength=4)
            for context in (before, after)
        ), sum(after == unit)

    gains = ContextProfiles(
        *map(np.array, zip(*map(build_context_profile, range(12))))
    ).gains(count_class_bigrams(classes), classes)
    assert np.diff(gains) == pytest.approx(
        np.diff(
            [[compute_log_likelihood(unit, c) for c in range(4)] for unit in range(12)]
        )
    )


def test_unit_keeps_current_class_on_tie():
    boundary_counts = np.array([[3.0, 0, 0, 0]])
    bigram_counts = np.zeros((4, 4))
    bigram_counts[0, 2] = bigram_counts[2, 0] = 3
    assert ContextProfiles(boundary_counts, boundary_counts, np.zeros(1)).best_classes(
        bigram_counts, np.array([2])
    ) == [2]


def test_exchange_sweeps_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(25)]
    texts = [
        rng.choices(words[n % 4 :: 2], range(1, 1 + len(words[n % 4 :: 2])), k=40)
        for n in range(30)
    ]
    tokens = [token for text in texts for token in [*text, END]]
    counts = Counter(tokens)
    units = [
        END,
        OTHER,
        *sorted(set(tokens) - {END}, key=lambda word: (-counts[word], word)),
    ]
    classes = {name: index and 1 + (index - 1) % 4 for index, name in enumerate(units)}

    def compute_log_likelihood(name: str, word_class: int) -> float:
        class_sequence = [
            word_class if token == name else classes[token] for token in tokens
        ]
        bigram_counts = Counter(pairwise([0, *class_sequence])).values()
        class_counts = Counter(class_sequence).values()
        return round(
            sum(n * math.log(n) for n in bigram_counts)
            - 2 * sum(n * math.log(n) for n in class_counts),
            8,
        )

    for step in range(2 * PARTS):
        for name in (name for name in units[step % PARTS :: PARTS] if name != END):
            classes[name] = max(
                [classes[name], 1, 2, 3, 4],
                key=lambda word_class: compute_log_likelihood(name, word_class),
            )
    docs_df = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    assert (
        dict(
            rows(
                train(
                    docs_df, Training(n_classes=5, sweeps=2, min_count=1)
                ).unit_classes()
            )
        )
        == classes
    )


def test_in_memory_lookup_and_join_produce_same_scores(spark):
    rare_word_rows = [
        (70 + n, f"deta rare{n}{'xyz'[n % 3] * 2} verbb") for n in range(45)
    ]
    docs_df = documents(spark, [*TRAINING_ROWS[:60], *rare_word_rows])
    config = replace(SMALL_TRAINING_CONFIG, sweeps=1, shard_tokens=400)
    lookup_model, join_model = (
        train(docs_df, replace(config, max_listed=limit)) for limit in (1_000, 9)
    )
    assert lookup_model.unlisted_classes is None and len(
        join_model.classes.names
    ) == 9 >= len(join_model.counts.names)
    assert f"{ENDING}zz" in rows(join_model.unlisted_classes, "name")
    assert rows(join_model.unit_classes()) == rows(lookup_model.unit_classes())
    assert np.allclose(
        rows(score(docs_df, join_model)), rows(score(docs_df, lookup_model))
    )


def test_tally_serialization_round_trips():
    tally = Tally(
        np.array([0, 1, 300, 2**40, 2**63 - 1]), np.array([1, 2**50, 0, 255, 256])
    )
    actual = {
        group: np.array(group_tally).tolist()
        for group, group_tally in unpack_tallies(
            [tally.packed(np.array([7, 0, 70_000, 0, 0]))]
        )
    }
    assert actual == {
        7: [[0], [1]],
        0: [[1, 2**40, 2**63 - 1], [2**50, 255, 256]],
        70_000: [[300], [0]],
    }


def test_no_class_mixes_parts_of_speech(model):
    classes_by_pos = [
        set(map_words_to_classes(model, words)) for words in PARTS_OF_SPEECH
    ]
    assert len(set.union(*classes_by_pos)) == sum(map(len, classes_by_pos))


def test_words_at_min_count_are_not_grouped_by_suffix_in_large_corpus(spark):
    noun, verb = "oddly", "long" * 20 + "ly"
    input_rows = [
        *((n, generate_sentences(n, 1_000)) for n in range(60)),
        (60, f"deta {noun} verba detb nounb {verb} " * 3),
    ]
    large_model = train(
        documents(spark, input_rows), Training(n_classes=6, sweeps=2, min_count=3)
    )
    unit_names = set(rows(large_model.unit_classes(), "name"))
    assert (
        len(unit_names - {END, OTHER}) == 3 * 7 + 2
        and len(set(map_words_to_units(unit_names, [noun, verb, "unknownly"]))) == 3
    )
    assert len(set(map_words_to_classes(large_model, [noun, verb]))) == 2


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark, model):
    held_out_text = generate_sentences(1_000, 50)
    scores = rows(
        score(
            documents(
                spark, [(1, held_out_text), (2, " ".join(held_out_text.split()[::-1]))]
            ),
            model,
        )
    )
    (*_, baseline, grammatical_score, _), (*_, reversed_baseline, reversed_score, _) = (
        scores
    )
    assert reversed_score < baseline < grammatical_score and baseline == pytest.approx(
        reversed_baseline
    )


def test_scores_match_reference_for_frequent_rare_and_unseen_words(spark, model):
    tokens = [
        token
        for _, text, *_ in TRAINING_ROWS
        for token in [*split_lowercase_words(text), END]
    ]
    counts = Counter(tokens)
    class_sequence = map_words_to_classes(model, tokens)
    bigram_counts = Counter(pairwise([0, *class_sequence]))
    class_counts = Counter(class_sequence)
    type_counts = Counter(map_words_to_classes(model, list(counts)))

    def compute_expected_scores(text: str | None) -> tuple:
        doc_tokens = [*split_lowercase_words(text), END]
        baseline = sum(
            math.log10((counts[token] + 0.1) / (len(tokens) + 0.1 * (len(counts) + 1)))
            for token in doc_tokens
        )
        log_prob = 0.0
        for token, (prev_class, curr_class) in zip(
            doc_tokens, pairwise([0, *map_words_to_classes(model, doc_tokens)])
        ):
            transition = (
                bigram_counts[prev_class, curr_class]
                + 6 * (class_counts[curr_class] + 1) / (len(tokens) + 6)
            ) / (class_counts[prev_class] + 6)
            emission = (
                1
                if token == END
                else (counts[token] + 0.1)
                / (class_counts[curr_class] + 0.1 * (type_counts[curr_class] + 1))
            )
            log_prob += math.log10(transition * emission)
        return (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            len(tokens),
            baseline,
            log_prob,
            10 ** (-log_prob / len(doc_tokens)),
        )

    input_rows = [(1, "Deta never seen END nouna"), *EDGE_CASE_ROWS]
    actual = rows(
        score(add_passthrough_columns(documents(spark, input_rows), "score"), model)
    )
    assert Counter(row[0] for row in actual) == Counter(row[0] for row in input_rows)
    for doc_id, text, *_ in input_rows:
        assert pytest.approx(compute_expected_scores(text)) in [
            row[1:] for row in actual if row[0] == doc_id
        ]


def test_handles_empty_training_and_scoring_input(spark, model):
    empty_model = train(documents(spark, []), Training(sweeps=1))
    ((_, n_tokens, n_known, train_tokens, baseline, log_prob, _),) = rows(
        score(documents(spark, [(1, "a b")]), empty_model)
    )
    assert (n_tokens, n_known, train_tokens, baseline) == (
        3,
        0,
        0,
        pytest.approx(0),
    ) and -math.inf < log_prob < 0
    assert rows(score(documents(spark, []), model)) == []
