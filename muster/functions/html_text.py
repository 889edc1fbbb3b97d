"""Extract elements, attributes and text from captured HTML pages.

An element ends at its end tag, at the next element with the same tag, or where the page was truncated. This works for
paragraphs, cells and links, which do not nest. Use :func:`extract_nested_contents` for elements that can.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    lit,
    lpad,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from muster.functions.binding import let
from muster.functions.text import Text, all_matches, collapse_whitespace

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_ANY_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}>"
_NON_CONTENT_PATTERN = r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>)"
_ENTITY_OR_TEXT = r"&#?\w++;?+|[^&]++|&"

# Map lookups are linear scans, so sort by code point: the most common entities have the lowest ones.
_NAMED_ENTITIES = json.dumps(
    {f"&{name}": html5[name] for name in sorted(html5, key=html5.get)}
)


def start_tag_pattern(tag: str, having: str = "") -> str:
    """Build a regex for a start tag, optionally requiring it to contain a match of ``having``."""
    condition = (
        rf"""(?=(?:[^>"'\s]++|\s|"[^"]*+"|'[^']*+')*?{having})""" if having else ""
    )
    return rf"<(?i:{tag})(?=[\s/>]){condition}{_ATTRIBUTES}>"


def attribute_pattern(name: str) -> str:
    """Build a regex for an attribute up to the start of its value."""
    return rf"""\s(?i:{name})\s*+=\s*+["']?+"""


def element_pattern(tag: str, having: str = "") -> str:
    """Build a regex for an element, capturing its content in the last group."""
    return rf"{start_tag_pattern(tag, having)}((?:[^<]++|<(?!/?(?i:{tag})[\s/>]))*+)"


def strip_non_content(page: Text) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for elements."""
    return regexp_replace(page, _NON_CONTENT_PATTERN, "")


def extract_contents(fragment: Text, tag: str) -> Column:
    """Extract the inner HTML of each element with this tag, in document order."""
    return all_matches(fragment, element_pattern(tag), 1)


def extract_nested_contents(fragment: Column, tag: str) -> Column:
    """Like :func:`extract_contents`, but for elements that can nest. Results are in start-tag order.

    An unclosed element ends where the next unclosed one starts, or at the end of the fragment.
    """
    nesting_pattern = (
        rf"<(?i:{tag})[\s/>](?:[^<]++|<(?!/?(?i:{tag})[\s/>]))*+<(?i:{tag})[\s/>]"
    )

    def extract(page: Column) -> Column:
        pieces = all_matches(
            page, rf"</?(?i:{tag})[\s/>](?:[^<]++|<(?!/?(?i:{tag})[\s/>]))*+"
        )
        return when(
            page.rlike(nesting_pattern), let(pieces, _extract_paired_contents)
        ).otherwise(extract_contents(page, tag))

    return let(fragment, extract)


def text(fragment: Column) -> Column:
    """Extract the visible text: strip tags, decode entities, and collapse and trim whitespace."""
    stripped = regexp_replace(fragment, _ANY_TAG, "")
    decoded = array_join(
        transform(all_matches(stripped, _ENTITY_OR_TEXT), _decode_entity), ""
    )
    return collapse_whitespace(
        when(fragment.contains("&"), decoded)
        .when(fragment.contains("<"), stripped)
        .otherwise(fragment)
    )


def _extract_paired_contents(pieces: Column) -> Column:
    """Pair start and end tags to extract element contents. Each item in ``pieces`` is a tag and the HTML after it."""

    def find_tags(closing: bool) -> Column:
        # The n-th start tag is preceded by n start tags; the other preceding tags are end tags, which gives its depth.
        def build_tag(position: Column, ordinal: Column) -> Column:
            depth = position - 2 * ordinal if closing else 2 * ordinal + 1 - position
            return struct(
                depth.alias("depth"),
                position.alias("at"),
                lit(closing).alias("closing"),
            )

        positions = transform(
            pieces,
            lambda piece, position: when(piece.startswith("</") == closing, position),
        )
        return transform(array_compact(positions), build_tag)

    def build_spans(tags_by_depth: Column) -> Column:
        def build_span(tag: Column, index: Column) -> Column:
            next_tag = get(tags_by_depth, index + 1)
            stop = when(next_tag.depth == tag.depth, next_tag.at)
            span = struct(
                stop.isNull().alias("open"), tag.at.alias("start"), stop.alias("stop")
            )
            return when(~tag.closing, span)

        return sort_array(array_compact(transform(tags_by_depth, build_span)))

    def extract_span_contents(spans_unclosed_last: Column) -> Column:
        def extract_content(span: Column, index: Column) -> Column:
            stop = coalesce(
                span.stop, get(spans_unclosed_last, index + 1).start, size(pieces)
            )
            element_html = array_join(
                transform(sequence(span.start, stop - 1), lambda i: pieces[i]), ""
            )
            return struct(
                span.start,
                regexp_replace(element_html, f"^{_ANY_TAG}", "").alias("content"),
            )

        return sort_array(transform(spans_unclosed_last, extract_content))["content"]

    return let(
        let(sort_array(concat(find_tags(False), find_tags(True))), build_spans),
        extract_span_contents,
    )


def _decode_entity(piece: Column) -> Column:
    digits = btrim(piece, lit("&#xX;"))
    code_point = (
        when(piece.rlike(r"^&#\d{1,7};"), digits)
        .when(piece.rlike(r"^&#[xX]\p{XDigit}{1,6};"), conv(digits, 16, 10))
        .cast("int")
    )
    is_valid_code_point = code_point.between(1, 0xD7FF) | code_point.between(
        0xE000, 0x10FFFF
    )
    numeric = when(
        is_valid_code_point, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
    named = try_element_at(from_json(lit(_NAMED_ENTITIES), "map<string,string>"), piece)
    return coalesce(
        when(piece.startswith("&#"), numeric).when(piece.startswith("&"), named), piece
    )
