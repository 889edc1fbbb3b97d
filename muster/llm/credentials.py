"""Detect leaked credentials by linking their parts.

A credential has up to three parts: an identifier, a secret and the endpoint they grant access to. Strong parts are
recognizable on their own. Most are not: a user name, a host or forty random characters are usually harmless. These
weak candidates are reported only when a complementary part occurs within the maximum link distance in the same scope.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, concat_ws, transform

from muster.llm.words import whole_text

MAX_LINK_DISTANCE = 200
SPANS_SCHEMA = "array<struct<kind: string, role: string, start: int, end: int, strong: boolean, partner_start: int>>"


class DetectionRule(NamedTuple):
    """A rule that detects one kind of part. The span is the last matched capture group, or else the whole match."""

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    strong: bool = False


class CredentialPart(NamedTuple):
    start: int
    rule_no: int
    end: int
    reported_start: int


_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_SECRET_NAME = "password|passwd|secret|token|api_?key"
_LOOSE_SECRET_NAME = (
    f"{_SECRET_NAME}|pwd|pass|passphrase|(?:secret|access|account|private)_?key"
)
_LOGIN_NAME = "user|user_?name|user_?id|login|uid|client_?id|app_?id|key_?id|account_?(?:name|id|sid)"
_HOST_NAME = "host|hostname|server|endpoint"
_SCHEME = r"\b[a-z][a-z0-9+]{1,15}://"
_HOST = r"[\w.-]*\w(?::\d{1,5})?"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_KEY_CHARACTER}*{char_class})" for char_class in ("[a-z]", "[A-Z]", "[0-9]")
)

RULES = (
    DetectionRule(
        "assign",
        "secret",
        rf"(?i)(?:{_SECRET_NAME}){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        8,
        strong=True,
    ),
    DetectionRule("access", "identifier", r"AKIA[A-Z0-9]+", 16, strong=True),
    DetectionRule("hex", "secret", r"[0-9a-f]{32,}", strong=True),
    DetectionRule(
        "password",
        "secret",
        rf"""(?i)(?<![a-z])(?:{_LOOSE_SECRET_NAME}){_ASSIGNMENT}([^\s"',;]+)""",
        4,
    ),
    DetectionRule("password", "secret", rf"{_SCHEME}[^\s:/@]*:([^\s/@]+)@"),
    DetectionRule(
        "key",
        "secret",
        rf"(?<![\w+/.-])(?!//){_MIXED_CHARS_LOOKAHEAD}{_KEY_CHARACTER}{{32,}}={{0,2}}",
    ),
    DetectionRule("session", "identifier", r"\bASIA[A-Z0-9]{12,}"),
    DetectionRule(
        "login",
        "identifier",
        rf"(?i)(?<![a-z])(?:{_LOGIN_NAME}){_ASSIGNMENT}([\w.@+-]*\w)",
    ),
    DetectionRule("login", "identifier", rf"{_SCHEME}([^\s:/@]+):[^\s/@]+@"),
    DetectionRule(
        "endpoint", "endpoint", rf"{_SCHEME}[^\s/@]*@({_HOST})|({_SCHEME}{_HOST})"
    ),
    DetectionRule(
        "endpoint", "endpoint", rf"(?i)(?<![a-z])(?:{_HOST_NAME}){_ASSIGNMENT}({_HOST})"
    ),
    DetectionRule(
        "endpoint", "endpoint", r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}:\d{1,5}\b"
    ),
)
STRONG_KINDS = [rule.kind for rule in RULES if rule.strong]

_PATTERNS = [re.compile(rule.pattern, re.ASCII) for rule in RULES]
# A scope ends at a blank line, a [section] header, or a line of dashes.
_SCOPE_BREAK = re.compile(r"\n[ \t]*(?:\[[^\[\]\n]*\][ \t]*|-{3,}[ \t]*)?\r?(?=\n)")
# Every finding involves a strong part or a secret, so its text matches this prefilter. Few texts do.
_PREFILTER_PATTERN = (
    rf"(?i:{_LOOSE_SECRET_NAME}){_ASSIGNMENT}|AKIA|://[^\s/@]*@|[a-f]{{32}}"
    rf"|[0-9]{_KEY_CHARACTER}{{15}}|{_KEY_CHARACTER}{{15}}[0-9]"
)


def find_credentials(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, with_names: bool = False
) -> DataFrame:
    """Add a ``credentials`` column with the spans of all reported parts, sorted by start and then :data:`RULES` order.

    Offsets are in code points and ends are exclusive. A span covers the value, not the name it is assigned to.
    ``with_names`` extends a strong assignment's span to include its name. Distance is always measured between values.
    ``partner_start`` is the start of the nearest complementary part, or null for an unlinked strong part.
    A secret complements an identifier or an endpoint, and the two are linked if at most ``reach`` characters apart.
    Ties are broken in favour of the earlier part.

    Each row is scanned in full and independently, without a shuffle. Duplicate rows are preserved, null or empty text
    has no spans, and empty input gives empty output. Other columns pass through, including nulls, but an existing
    ``credentials`` column is replaced.
    """

    @arrow_udf(SPANS_SCHEMA)
    def scan_udf(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        spans_per_text = [
            (
                list(find_linked_spans(texts[i].as_py(), reach, with_names))
                if should_scan
                else []
            )
            for i, should_scan in enumerate(prefilter_mask)
        ]
        label_fields = [("kind", pa.string()), ("role", pa.string())]
        span_fields = [
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("strong", pa.bool_()),
            ("partner_start", pa.int32()),
        ]
        return pa.array(spans_per_text, pa.list_(pa.struct(label_fields + span_fields)))

    return docs.withColumn("credentials", scan_udf(whole_text()))


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def find_linked_spans(
    text: str, reach: int = MAX_LINK_DISTANCE, with_names: bool = False
) -> Iterator[tuple]:
    """Interval-join secrets to the other parts in the same scope, and yield the spans of strong or linked parts."""
    scope_breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    parts = _find_candidates(text, with_names)
    group_keys = [
        (bisect_right(scope_breaks, part.start), RULES[part.rule_no].role == "secret")
        for part in parts
    ]
    parts_by_key = defaultdict(list)
    for part, key in zip(parts, group_keys, strict=True):
        parts_by_key[key].append(part)
    index_by_key = {key: _IntervalIndex(group) for key, group in parts_by_key.items()}

    sorted_parts = sorted(
        zip(parts, group_keys, strict=True),
        key=lambda pair: (pair[0].reported_start, pair[0].rule_no),
    )
    for part, (scope, is_secret) in sorted_parts:
        rule = RULES[part.rule_no]
        complement_index = index_by_key.get((scope, not is_secret))
        partner = complement_index.nearest(part, reach) if complement_index else None
        if rule.strong or partner:
            partner_start = partner.reported_start if partner else None
            yield rule.kind, rule.role, part.reported_start, part.end, rule.strong, partner_start


def _find_candidates(text: str, with_names: bool) -> list[CredentialPart]:
    """Return all strong parts, plus weak parts that do not overlap a part found by an earlier rule."""
    parts, covered_mask = [], bytearray(len(text))
    for rule_no, (rule, pattern) in enumerate(zip(RULES, _PATTERNS, strict=True)):
        for match in pattern.finditer(text):
            start, end = match.span(match.lastindex or 0)
            if end - start >= rule.min_length and (
                rule.strong or 1 not in covered_mask[start:end]
            ):
                parts.append(
                    CredentialPart(
                        start,
                        rule_no,
                        end,
                        match.start() if with_names and rule.strong else start,
                    )
                )
                covered_mask[start:end] = b"\x01" * (end - start)
    return sorted(parts)


class _IntervalIndex:
    """Parts sorted by start offset. Binary search avoids pairwise comparisons on large credential dumps."""

    def __init__(self, parts: list[CredentialPart]):
        self.parts = parts
        self.starts = [part.start for part in parts]
        self.last_ending = list(
            accumulate(parts, lambda acc, part: part if part.end > acc.end else acc)
        )

    def nearest(self, part: CredentialPart, reach: int) -> CredentialPart | None:
        def distance_to(other: CredentialPart) -> int:
            return max(other.start - part.end, part.start - other.end)

        next_index = bisect_right(self.starts, part.start)
        closest = min(
            self.last_ending[max(next_index - 1, 0) : next_index]
            + self.parts[next_index : next_index + 1],
            key=distance_to,
        )
        return closest if distance_to(closest) <= reach else None
