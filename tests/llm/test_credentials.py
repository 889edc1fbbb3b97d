"""Test credential detection. All keys, passwords and hosts here are fake and grant no access."""

import random
import re

import pytest

from muster.llm.credentials import find_credentials, find_linked_spans, format_spans
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_passthrough_columns,
    collect_and_check_passthrough,
    documents,
)

ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
RANDOM_KEY = "Ab1/" * 10


def detect_credentials(text: str, **options) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, _, start, end, *_ in find_linked_spans(text, **options)
    ]


def find_strong_spans_brute_force(text: str, with_names: bool = False) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = re.finditer(assignment_pattern, text, re.I | re.A)
    spans = [
        (m.start(0 if with_names else 2), 0, "assign", m.end(2))
        for m in matches
        if len(m[2]) >= 8
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"{RANDOM_KEY} alone", []),
        ("user=ada host=db.example at https://db.example/help", []),
        ("pwd=hunter2", []),
        (
            f"{ACCESS_KEY_ID} {RANDOM_KEY}",
            [("access", ACCESS_KEY_ID), ("key", RANDOM_KEY)],
        ),
        (f"{ACCESS_KEY_ID}\n\n{RANDOM_KEY}", [("access", ACCESS_KEY_ID)]),
        ("[one]\r\nuser = ada\r\n[two]\r\npwd = hunter2", []),
        ("user: ada\npwd: hunter2", [("login", "ada"), ("password", "hunter2")]),
        (
            "ftp://ada:s3c@db.example:21/x",
            [("login", "ada"), ("password", "s3c"), ("endpoint", "db.example:21")],
        ),
        (
            "token=abcdefgh for 192.0.2.1:443",
            [("assign", "abcdefgh"), ("endpoint", "192.0.2.1:443")],
        ),
    ],
)
def test_weak_matches_require_complementary_match_in_same_scope(text, expected):
    assert detect_credentials(text) == expected


def test_link_distance_counts_characters_between_spans():
    assert [
        len(detect_credentials(f"user=ada{' ' * gap}{RANDOM_KEY}", reach=10))
        for gap in (10, 11)
    ] == [2, 0]


def test_links_each_span_to_nearest_partner_in_large_credential_dump():
    spans = list(find_linked_spans("user=ada pwd=hunter2 and so on\n" * 20_000))
    assert len(spans) == 40_000 and all(
        abs(span[2] - span[5]) == len("ada pwd=") for span in spans
    )


@pytest.mark.parametrize("seed", range(20))
def test_links_match_brute_force_on_injected_spans(seed):
    templates = [
        ("user=", "ada", "login"),
        ("host=", "db.example", "endpoint"),
        ("", ACCESS_KEY_ID, "access"),
    ]
    templates += [
        ("pwd=", "hunter2", "password"),
        ("", RANDOM_KEY, "key"),
        ("token=", "abcdefgh", "assign"),
    ]
    rng, text, scope, injected_spans = random.Random(seed), "", 0, []
    for index in rng.choices(range(len(templates)), k=60):
        prefix, value, kind = templates[index]
        start, separator = len(text + prefix), rng.choice(
            [" ", " " * 6, " " * 40, "\n", "\n\n"]
        )
        injected_spans.append((scope, index >= 3, kind, start, start + len(value)))
        text, scope = text + prefix + value + separator, scope + (separator == "\n\n")

    expected = []
    for scope, is_secret, kind, start, end in injected_spans:
        candidates = [
            (max(other[3] - end, start - other[4]), other[3])
            for other in injected_spans
            if other[:2] == (scope, not is_secret)
        ]
        _, partner_start = min(
            (candidate for candidate in candidates if candidate[0] <= 30),
            default=(None, None),
        )
        if partner_start is not None or kind in ("access", "assign"):
            expected.append((kind, start, end, partner_start))
    assert [
        (kind, start, end, partner_start)
        for kind, _, start, end, _, partner_start in find_linked_spans(text, 30)
    ] == expected


def test_scan_matches_brute_force_on_random_and_edge_case_rows(spark):
    fragments = [
        "Token",
        "apiKEY",
        "api_key",
        "ſecret",
        "passwd",
        "pwd",
        "user",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ]
    fragments += [
        "AKIA",
        "ABCD1234",
        "abcdef01" * 2,
        "a" * 31,
        "x.y",
        "ftp://",
        ":",
        "@",
        RANDOM_KEY,
    ]
    rng = random.Random(0)
    random_rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(3_000)
    ]
    input_rows = [*random_rows, *EDGE_CASE_ROWS, (910, "x " * 500_000 + ACCESS_KEY_ID)]

    actual = collect_and_check_passthrough(
        find_credentials(
            add_passthrough_columns(documents(spark, input_rows), "Credentials")
        )
    )
    assert len(actual) == len(input_rows)
    for row in actual:
        text, spans = row["text"] or "", row["credentials"]
        assert [
            (s["kind"], s["start"], s["end"]) for s in spans if s["strong"]
        ] == find_strong_spans_brute_force(text)
        assert [tuple(span.values()) for span in spans] == list(find_linked_spans(text))


def test_spans_with_same_start_are_ordered_by_kind(spark):
    result_df = find_credentials(
        documents(spark, [(1, "😀 secret=" + "a" * 32), (2, None)])
    )
    assert rows(
        result_df.select(format_spans(result_df.credentials).alias("spans")), "spans"
    ) == ["", "assign:9:41,hex:9:41"]


def test_with_names_includes_key_name_in_assignment_span(spark):
    input_rows = [
        (1, "😀 secret=" + "a" * 32),
        (2, f"{ACCESS_KEY_ID}TOKEN' : 'abcdefgh'"),
        (3, "token=short"),
    ]
    result_df = find_credentials(documents(spark, input_rows), with_names=True)
    actual = rows(
        result_df.select("doc_id", format_spans(result_df.credentials).alias("spans"))
    )
    assert actual == [
        (1, "assign:2:41,hex:9:41"),
        (2, "access:0:25,assign:20:38"),
        (3, ""),
    ]


def test_with_names_changes_start_offsets_but_not_link_distance():
    text = "user=ada token=abcdefgh"
    assert [
        (span[2], span[5]) for span in find_linked_spans(text, 7, with_names=True)
    ] == [(5, 9), (9, 5)]
    assert detect_credentials(text, reach=6, with_names=True) == [
        ("assign", "token=abcdefgh")
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_credentials(documents(spark, []))) == []
