"""Line-first quality rules, in built-in functions alone and without a shuffle.

Judging a page whole throws away good articles for their menus and keeps the menus of the others. So every line is
judged first, the failing ones are removed, and a document is rejected when that has cost it too much of its text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from muster.functions.binding import let
from muster.llm.tables import packed, unpack_columns
from muster.llm.words import (
    SHINGLE_WORDS,
    WHITE_SPACE,
    has_word,
    indices,
    split_lines,
    shingle_at,
    whole_text,
    split_words,
)
from muster.operators.sharing import fence

SYMBOL_PATTERN = "[#*$%&|<>]"
LINE_RULES = ("boilerplate", "navigation", "punctuation")

_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|\z)|[。！？]|[:;]\s*\z"""
_NOISE_PATTERN = r"[#*$%&<>{}^~]|[!?](?=[!?])"
_SEPARATOR_PATTERN = r"[|•·]|(?<=\s)[>»›/](?=\s)"
# What menus, and what legal, consent and placeholder notices say.
_MENU_ITEM_PATTERN = (
    r"(?i)^\W*+(?:home|menu|search|log ?(?:in|out)|sign (?:in|up|out)|next(?: page)?|previous(?: page)?|read more"
    r"|back to top|skip to (?:main )?content|share(?: this)?|contact us|about us|click here)\W*+\z"
)
_NOTICE_PATTERN = (
    r"(?i)all rights reserved|^\s*+(?:©|copyright (?:©|\(c\)|\d{4}))|privacy policy|terms of (?:use|service)"
    r"|cookie policy|(?:uses?|accept(?: all)?|use of) cookies|enable javascript|javascript is (?:disabled|required)"
    r"|lorem ipsum|subscribe to our newsletter"
)


@dataclass(frozen=True)
class QualityRules:
    """The thresholds. The first three judge documents, the others lines."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 50
    max_noise_percent: int = 8
    max_menu_item_chars: int = 30
    max_notice_chars: int = 200


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each document's measures, its ``clean_text`` without the failing lines, and whether it is ``kept``.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, the code points in them, and :data:`SYMBOLS`.
    - ``n_dup_lines`` counts the lines with a word that equal an earlier line.
    - ``n_repeat_words`` counts the words inside any five-word window that the text has more than once.
    - ``base_failed`` tells that the text as given is too short or too repetitive.
    - ``n_<rule>_lines`` counts the lines removed by each of :data:`LINE_RULES`, the first that fails.
    - ``lost_chars`` is the part of ``word_chars`` that went with them.

    Each row is judged whole and by itself: repeated rows repeat, no rows give no rows, and other columns pass
    through, null or not, unless an added one has their name and replaces them. A null text is empty, and so has counts
    of zero and is rejected. Blank lines stay.
    """
    text = col("text")
    judged = packed(docs, text=whole_text()).withColumns(
        {
            "words": split_words(text),
            "lines": transform(
                split_lines(text),
                lambda x: struct(x.alias("line"), _fault(x, rules).alias("fault")),
            ),
        }
    )
    passed = F.filter("lines", lambda line: line.fault.isNull())["line"]
    failed = F.filter("lines", lambda line: line.fault.isNotNull())["line"]
    measures = {
        "n_words": size("words"),
        "word_chars": _count_word_chars(text),
        "n_symbols": _count_matches(text, SYMBOL_PATTERN),
        "n_dup_lines": let(
            F.filter("lines.line", has_word),
            lambda own: size(own) - size(array_distinct(own)),
        ),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        **{f"n_{rule}_lines": _count_failing_lines(rule) for rule in LINE_RULES},
        "lost_chars": let(array_join(failed, ""), _count_word_chars),
    }
    counts = [measure.cast("long").alias(name) for name, measure in measures.items()]
    measured = fence(
        judged.select("row", *counts, array_join(passed, "\n").alias("clean_text"))
    )

    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    lost_too_much = 100 * col("lost_chars") > rules.max_lost_percent * col("word_chars")
    verdicts = {"base_failed": base_failed, "kept": ~base_failed & ~lost_too_much}
    return unpack_columns(
        measured, {name: col(name) for name in [*measures, "clean_text"]} | verdicts
    )


def retains_enough_text(
    text: Column, clean_text: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Whether a text from which another step has removed lines is still long enough, and has not lost too much."""
    before, left = (
        _count_word_chars(version).cast("long") for version in (text, clean_text)
    )
    return (size(split_words(clean_text)) >= rules.min_words) & (
        100 * left >= (100 - rules.max_lost_percent) * before
    )


def _fault(line: Column, rules: QualityRules) -> Column:
    """The first of :data:`LINE_RULES` that the line fails, or null."""

    def judge(length: Column) -> Column:
        is_notice = (length <= rules.max_notice_chars) & line.rlike(_NOTICE_PATTERN)
        least_separators = greatest(lit(2), length / rules.max_menu_item_chars - 1)
        is_menu = line.rlike(_MENU_ITEM_PATTERN) | (
            _count_matches(line, _SEPARATOR_PATTERN) >= least_separators
        )
        is_noisy = _count_matches(line, _NOISE_PATTERN) > greatest(
            lit(2), length * (rules.max_noise_percent / 100)
        )
        return (
            when(is_notice, "boilerplate")
            .when(is_menu, "navigation")
            .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )

    return when(has_word(line), let(F.length(line), judge))


def _count_failing_lines(rule: str) -> Column:
    return size(F.filter("lines.fault", lambda fault: fault == rule))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_word_chars(text: Column) -> Column:
    for space in WHITE_SPACE:
        text = replace(text, lit(space))
    return F.length(text)


def _count_repeated_words(all_words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Sorting brings equal windows together. Numbers sort much faster than strings, so the windows are first sorted as
    a 32-bit hash above their position, and only those whose hash recurs are then compared word for word.
    """

    def hashed(start: Column) -> Column:
        return shiftleft(F.hash(*shingle_at(all_words, start)).cast("long"), 32) + start

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *shingle_at(all_words, start)).alias("window"),
            start.alias("start"),
        )

    def covered(starts: Column) -> Column:
        fresh = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(SHINGLE_WORDS)),
        )
        return aggregate(fresh, lit(0), lambda total, count: total + count)

    windows = transform(indices(size(all_words) - (SHINGLE_WORDS - 1)), hashed)
    suspects = _filter_duplicate_entries(windows, lambda entry: shiftright(entry, 32))
    repeats = _filter_duplicate_entries(
        transform(suspects, spelled), lambda entry: entry.window
    )
    return let(sort_array(repeats["start"]), covered)


def _filter_duplicate_entries(entries: Column, key) -> Column:
    """The entries that share their ``key``, which must lead their sort order, with another."""

    def like_a_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, at: key(x).isin(
                key(get(ordered, at - 1)), key(get(ordered, at + 1))
            ),
        )

    return let(sort_array(entries), like_a_neighbour)
