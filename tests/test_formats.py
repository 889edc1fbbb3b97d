"""Test parsing of CSV, JSON and HTML string columns against the Python standard library."""

import csv
import html
import io
import json
import random

from hypothesis import given as for_all
from hypothesis import settings, strategies
from pyspark.sql.functions import array, array_size, create_map, lit, size, transform

from muster.functions import csv_text, html_text, json_text
from tests.builders import check, evaluate_column_function

hypothesis_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)

edge_case_text = strategies.text("ab1 ,\"'\n\r\\|[]{}:é😀uD", max_size=8)
csv_tables = strategies.lists(
    strategies.lists(edge_case_text, min_size=1, max_size=5), min_size=1, max_size=5
)
json_values = strategies.recursive(
    strategies.none()
    | strategies.booleans()
    | strategies.integers()
    | strategies.floats(-1e30, 1e30)
    | edge_case_text,
    lambda inner: strategies.lists(inner, max_size=3)
    | strategies.dictionaries(edge_case_text, inner, max_size=3),
    max_leaves=6,
)
json_objects = strategies.lists(
    strategies.dictionaries(edge_case_text, json_values, max_size=4),
    min_size=10,
    max_size=20,
)


def members(document):
    return json_text.parse_members(document)


def make_member_reader(read_value):
    return lambda document: read_value(
        json_text.get_member(members(document), lit("x"))
    )


@hypothesis_settings
@for_all(
    strategies.lists(csv_tables, min_size=10, max_size=20),
    strategies.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    strategies.sampled_from(["\n", "\r\n"]),
)
def test_csv_round_trip(spark, tables, quoting, line_terminator):
    def to_csv(table: list[list[str]]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            table
        )
        return buffer.getvalue()

    assert (
        evaluate_column_function(
            spark, csv_text.rows, [to_csv(table) for table in tables]
        )
        == tables
    )


def test_csv_fields_are_resolved_by_document_header(spark):
    def select_fields(document):
        positions = csv_text.positions(csv_text.parse_header(document), ["a", "b"])
        return transform(
            csv_text.records(document),
            lambda record: csv_text.extract_fields(record, positions),
        )

    cases = {
        "b,extra,a\r\n1,2,3\r\n\r\n4\r\n5,6,7,8": [["3", "1"], [None, "4"], ["7", "5"]],
        'a\n""\n5" nail,surplus\n': [["", None], ['5" nail', None]],
        "A,b\n1,": [[None, ""]],
        "a,b\n": [],
        "": [],
    }
    check(spark, select_fields, cases)


def test_large_quoted_csv_field_does_not_overflow_stack(spark):
    field = 'say "hi",\n' * 200_000
    assert evaluate_column_function(
        spark, csv_text.rows, ['"' + field.replace('"', '""') + '",end']
    ) == [[[field, "end"]]]


@hypothesis_settings
@for_all(json_objects, strategies.booleans(), strategies.sampled_from([None, 2]))
def test_json_text_returns_unquoted_string_or_compact_json(
    spark, objects, ensure_ascii, indent
):
    def to_text(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    def extract_entries(document):
        return transform(
            json_text.get_entries(members(document)),
            lambda e: array(e["name"], json_text.text(e["value"])),
        )

    documents = [
        json.dumps(obj, ensure_ascii=ensure_ascii, indent=indent) for obj in objects
    ]
    assert evaluate_column_function(spark, extract_entries, documents) == [
        [[k, to_text(v)] for k, v in obj.items()] for obj in objects
    ]


@hypothesis_settings
@for_all(json_objects)
def test_json_update_preserves_other_members_and_their_types(spark, objects):
    changes = create_map(
        lit("a"), json_text.from_string(lit('["new"]')), lit("b"), lit(None)
    )
    updated = evaluate_column_function(
        spark,
        lambda document: json_text.update_members(members(document), changes),
        map(json.dumps, objects),
    )
    expected = [
        {**{k: v for k, v in obj.items() if k != "b"}, "a": '["new"]'}
        for obj in objects
    ]
    assert [json.loads(document) for document in updated] == expected


def test_json_text_preserves_number_formatting(spark):
    cases = {
        '{"x": 1.50}': "1.50",
        '{"x": [1e3, 0.00010]}': "[1e3,0.00010]",
        '{"x": 12345678.5}': "12345678.5",
    }
    check(spark, make_member_reader(json_text.text), cases)


def test_json_kind_distinguishes_quoted_from_unquoted_values(spark):
    values = {
        '"7"': "string",
        "7": "number",
        '"true"': "string",
        "true": "boolean",
        '"[]"': "string",
        "[]": "array",
    }
    cases = {
        f'{{"x": {value}}}': kind
        for value, kind in {**values, "{}": "object", "null": None}.items()
    }
    check(spark, make_member_reader(json_text.kind), cases)


def test_fuzzed_json_member_names_match_stdlib_parser(spark):
    def get_expected_names(document: str) -> list[str]:
        try:
            parsed = json.loads(document)
        except json.JSONDecodeError:
            return []
        return list(parsed) if isinstance(parsed, dict) else []

    def mutate(document: str) -> str:
        index = rng.randrange(len(document))
        return (
            document[:index]
            + rng.choice(["", *'{}[]",:\\ 10.e-'])
            + document[index + rng.randrange(4) :]
        )

    rng = random.Random(0)
    valid_json = '{"a": [1.50, {"seal": null}], "7": "x\\\\", "b": -2e3, "c": "4"}'
    documents = [mutate(mutate(valid_json)) for _ in range(20_000)] + [
        '{"a": "\\1}',
        '{"a": 1},{"seal":null}]}',
    ]
    check(
        spark,
        lambda document: json_text.names(members(document)),
        {text: get_expected_names(text) for text in documents},
    )


def test_malformed_or_non_object_json_has_no_members(spark):
    # These documents are intentionally invalid.
    invalid = ['{"x": 1', "{'x': 1}", '{"x": 01}', '[{"x": 1}]', '"x"', "", None]
    assert evaluate_column_function(
        spark, lambda document: json_text.names(members(document)), invalid
    ) == [[]] * len(invalid)


def test_truncated_json_has_no_members(spark):
    full_json = '{"a": "x", "b": {"c": [{"d": null}, {"d": "y"}], "e": true}, "f": [1.5, false], "g": null, "h": 7}'
    schema = "a string, b struct<c: array<struct<d: string>>, e: boolean>, f string, g string, h boolean"
    prefixes = [full_json[:length] for length in range(len(full_json))]

    check(
        spark,
        lambda document: json_text.declared(document, schema)["a"],
        {**dict.fromkeys(prefixes), full_json: "x"},
    )
    check(
        spark,
        lambda document: size(json_text.names(members(document))),
        {**dict.fromkeys(prefixes, 0), full_json: 5},
    )
    array_cases = {
        **dict.fromkeys(f"[{full_json}, {prefix}" for prefix in [*prefixes, full_json]),
        f"[{full_json}]": 1,
    }
    check(
        spark,
        lambda document: array_size(json_text.items(json_text.parse(document))),
        array_cases,
    )


def test_html_text_decodes_entities_once(spark):
    fragments = [
        "Q&amp;A",
        "&amp;lt;",
        "Zo&euml;&#39;s &#x1F600;",
        "a &unknown; b & c",
        "1 &lt; 2",
        "&apos;x&quot;",
    ]
    assert evaluate_column_function(spark, html_text.text, fragments) == [
        html.unescape(fragment) for fragment in fragments
    ]


def test_html_text_strips_tags_and_collapses_whitespace(spark):
    cases = {
        '\n <b title="a > b">Role</b>&nbsp;\t ID ': "Role ID",
        "1 < 2": "1 < 2",
        "<br/>": "",
        None: None,
    }
    check(spark, html_text.text, cases)


def test_html_elements_end_at_closing_tag_next_opening_tag_or_end_of_input(spark):
    def extract_paragraphs(page):
        return html_text.extract_contents(html_text.strip_non_content(page), "p")

    page = "<pre>no</pre><P class='x'>a</P><!-- <p>no</p> --><script>'<p>no'</script><p>b<p><i>c</i> cut o"
    check(spark, extract_paragraphs, {page: ["a", "b", "<i>c</i> cut o"]})


def test_json_with_trailing_content_or_unquoted_key_has_no_members(spark):
    # These documents are intentionally invalid.
    invalid = [
        '{"x": 1} oops',
        '{"x": 1}{"x": 2}',
        '{"x": 1}, 2]',
        '{"x": 1}]',
        '{"x": 1},',
        "{12: 3}",
    ]
    valid = ' {"x": 1}\n'
    check(
        spark,
        lambda document: json_text.names(members(document)),
        {**dict.fromkeys(invalid, []), valid: ["x"]},
    )
    check(
        spark,
        lambda document: json_text.declared(document, "x int")["x"],
        {**dict.fromkeys(invalid), valid: 1},
    )
    check(
        spark,
        lambda document: array_size(json_text.items(json_text.parse(document))),
        {"[1] x": None, "[1]": 1},
    )


def test_csv_rows_preserves_blank_lines(spark):
    check(
        spark,
        csv_text.rows,
        {
            "Title\n\r\nState,Quiz\n": [["Title"], [""], ["State", "Quiz"]],
            "\n": [[""]],
            "": [],
        },
    )


def test_all_named_entities_are_decoded(spark):
    check(
        spark,
        html_text.text,
        {"a&commat;b&period;org": "a@b.org", "&copy 2026 &NotEqualTilde;": "© 2026 ≂̸"},
    )


def test_html_element_contents_include_closed_nested_elements_with_same_tag(spark):
    cases = {
        "<s>a</s>x<s id=1>b</s>": ["a", "b"],
        "</s><s>a<S>b<s>c</s></S>d</s>x<s>e</s>": [
            "a<S>b<s>c</s></S>d",
            "b<s>c</s>",
            "c",
            "e",
        ],
        "<s>a<s>b</s>c<s>d cut o": ["a<s>b</s>c", "b", "d cut o"],
        "<span>none</span>": [],
        None: None,
    }
    check(spark, lambda page: html_text.extract_nested_contents(page, "s"), cases)
