"""Extract the main text of web pages with a two-pass block classifier.

Based on Pomikálek, "Removing boilerplate and duplicate content from web corpora" (2011). Prose is long, has low
link density and high stop word density, so the first pass can classify many blocks in isolation. Headings and short
paragraphs look like menu entries, but content and boilerplate both occur in contiguous runs, so the second pass gives
each ambiguous block the label of its nearest classified neighbours.

The first pass also uses tags and class names (*marks*), which are needed to separate adverts and comments from the
article. A mark is overridden when it turns out to enclose the article's prose, and a mark that is only a hint can be
overridden by neighbouring blocks.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from muster.llm.html_blocks import HEADING_TAGS, Block, parse_text_blocks
from muster.llm.page_marks import Mark, BoilerplateLevel
from muster.llm.words import whole_text

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the their "
    "they this to was we were which will with you "
    "als auch auf aus bei das dem den der des die ein eine einen er es für im ist mit nicht sich sie sind und von zu "
    "à au avec ce dans de du elle en est et il la le les ne par pas pour que qui sont sur un une "
    "al como con del el las lo los más no para por se su una y".split()
)

_BODY_TEXT_TAGS = ("p", "pre", "blockquote")
_SENTENCE_END = re.compile(r"""[.!?…؟।]["'”’»)]*(?: |$)|[。！？]""")
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|\buses? cookies|accept (?:all )?cookies|cookie policy|privacy policy|our newsletter"
    r"|^(?:advertisement|sponsored)\b",
    re.IGNORECASE,
)
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|kommentare|commentaires|comentarios)"
    r"(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds and stop words used by the first pass to detect prose, navigation and notices."""

    min_chars: int = 100
    min_stop_word_density: float = 0.15
    max_link_density: float = 0.5
    max_notice_chars: int = 300
    stop_words: frozenset[str] = STOP_WORDS


class BlockLabel(Enum):
    """First-pass classification of a block."""

    CONTENT = auto()
    FURNITURE = auto()
    # Takes the label of its nearer neighbour.
    AMBIGUOUS = auto()
    # Kept only if both neighbours are content.
    DOUBTFUL = auto()
    # Boilerplate embedded in the article; skipped when looking up neighbours.
    INSERT = auto()


class _Neighbour(NamedTuple):
    is_content: bool
    shared_depth: int
    tag: str


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text``, the content blocks of ``html`` joined by newlines, and ``n_chars``, its length in code points.

    Each page is parsed in full and independently, without a shuffle. Duplicate rows are preserved, empty input gives
    empty output, and other columns pass through unchanged. A null, empty or boilerplate-only page yields an empty
    string. Unclosed, unmatched and truncated tags are tolerated. Existing columns with the same names as the output
    columns are replaced.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), rules) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return pages.withColumn("text", extract_text_udf(whole_text("html"))).withColumn(
        "n_chars", length("text").cast("long")
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks, marks = parse_text_blocks(html)
    content_mask = _resolve_ambiguous_blocks(
        blocks, _classify_blocks(blocks, marks, rules)
    )
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, content_mask, strict=True)
        if is_content
    )


def _classify_blocks(
    blocks: list[Block], marks: list[Mark], rules: BlockRules
) -> list[BlockLabel]:
    """Classify each block by its own text and its enclosing markup (first pass)."""
    prose_mask = _detect_prose(blocks, rules)
    levels, lead_idx = _resolve_boilerplate_levels(blocks, marks, prose_mask, rules)
    has_article = _has_marked_article(
        [block for block, level in zip(blocks, levels, strict=True) if not level]
    )
    if has_article and lead_idx is not None and blocks[lead_idx].in_article:
        levels = list(map(max, levels, _flag_blocks_outside_article(blocks, lead_idx)))

    def assign_label(
        block: Block, is_prose: bool, level: BoilerplateLevel
    ) -> BlockLabel:
        if not level:
            return _classify_block(block, is_prose, has_article, rules)
        if level == BoilerplateLevel.HINTED and (is_prose or block.tag in HEADING_TAGS):
            return BlockLabel.DOUBTFUL
        return (
            BlockLabel.INSERT
            if block.in_article and block.mark
            else BlockLabel.FURNITURE
        )

    return list(map(assign_label, blocks, prose_mask, levels))


def _detect_prose(blocks: list[Block], rules: BlockRules) -> list[bool]:
    """Flag long blocks with few links and many stop words. Other languages fall back to sentence punctuation."""

    def has_stop_words(block: Block) -> bool:
        words = block.text.lower().split(" ")
        return sum(
            map(rules.stop_words.__contains__, words)
        ) >= rules.min_stop_word_density * len(words)

    candidates = {
        i: b
        for i, b in enumerate(blocks)
        if len(b.text) >= rules.min_chars and _is_plain_text(b, rules)
    }
    prose_indices = {i for i, block in candidates.items() if has_stop_words(block)}
    if 2 * sum(len(candidates[i].text) for i in prose_indices) < sum(
        len(block.text) for block in candidates.values()
    ):
        prose_indices |= {
            i for i, block in candidates.items() if _SENTENCE_END.search(block.text)
        }
    return [i in prose_indices for i in range(len(blocks))]


def _classify_block(
    block: Block, is_prose: bool, has_article: bool, rules: BlockRules
) -> BlockLabel:
    in_main_article = block.in_article and has_article
    in_teaser = block.in_article and not has_article
    has_body_tag = block.tag in _BODY_TEXT_TAGS
    if is_prose:
        return BlockLabel.AMBIGUOUS if in_teaser else BlockLabel.CONTENT
    if _is_link_heavy(block, rules):
        return (
            BlockLabel.DOUBTFUL
            if block.tag != "li" and _SENTENCE_END.search(block.text)
            else BlockLabel.FURNITURE
        )
    if in_main_article and block.tag == "h1":
        return BlockLabel.CONTENT
    if _is_notice(block, rules):
        # The article itself may mention cookies or copyright.
        return BlockLabel.AMBIGUOUS if in_main_article else BlockLabel.FURNITURE
    if len(block.text) < rules.min_chars:
        return BlockLabel.AMBIGUOUS
    # Treat a long non-prose block as a keyword list unless it is marked up as body text.
    if in_main_article and has_body_tag:
        return BlockLabel.CONTENT
    return (
        BlockLabel.AMBIGUOUS
        if in_main_article or has_body_tag
        else BlockLabel.FURNITURE
    )


def _is_link_heavy(block: Block, rules: BlockRules) -> bool:
    return block.link_chars > rules.max_link_density * len(block.text)


def _is_notice(block: Block, rules: BlockRules) -> bool:
    return len(block.text) <= rules.max_notice_chars and bool(
        _NOTICE_PATTERN.search(block.text)
    )


def _is_plain_text(block: Block, rules: BlockRules) -> bool:
    return not _is_link_heavy(block, rules) and not _is_notice(block, rules)


def _resolve_boilerplate_levels(
    blocks: list[Block], marks: list[Mark], prose_mask: list[bool], rules: BlockRules
) -> tuple[list[BoilerplateLevel], int | None]:
    """Return each block's boilerplate level, ignoring marks that enclose the article, and the lead paragraph's index.

    Any mark that contains the title and most of the page is ignored. A mark that is not firm is ignored if it contains
    the title or the first paragraph after it, and either contains most of the body text or hints at an article. A
    hint-level mark is also ignored if it meets both of those last two conditions. Intruding marks are searched for the
    article only if none is found elsewhere.
    """

    def sum_by_mark(amounts: Iterable[tuple[Mark | None, int]]) -> Counter:
        totals = Counter()
        for mark, amount in amounts:
            totals[mark] += amount
        for mark in reversed(marks):
            totals[mark.outer] += totals[mark]
        return totals

    def compute_levels(should_ignore: Callable[[Mark], bool]) -> list[BoilerplateLevel]:
        levels = {None: BoilerplateLevel.NONE}
        for mark in marks:
            levels[mark] = (
                levels[mark.outer]
                if should_ignore(mark)
                else max(levels[mark.outer], mark.statement.suspicion)
            )
        return [
            BoilerplateLevel.FIRM if i in comment_indices else levels[block.mark]
            for i, block in enumerate(blocks)
        ]

    def wraps_page(mark: Mark) -> bool:
        return title_counts[mark] > 0 and 2 * char_counts[mark] > char_counts[None]

    def contains_article(mark: Mark) -> bool:
        level, _, hints_article = mark.statement
        has_most_text = 2 * body_chars[mark] > body_chars[None] or (
            level == BoilerplateLevel.INTRUDING and paragraph_counts[mark] > 1
        )
        if title_or_lead_counts[mark]:
            return has_most_text or hints_article
        return level == BoilerplateLevel.HINTED and has_most_text and hints_article

    def is_body_text(i: int) -> bool:
        block = blocks[i]
        is_paragraph = block.tag in _BODY_TEXT_TAGS and (
            block.in_article or bool(_SENTENCE_END.search(block.text))
        )
        return prose_mask[i] or (is_paragraph and _is_plain_text(block, rules))

    comment_indices = set(_find_comment_blocks(blocks))
    title_counts = sum_by_mark((m, m.has_title) for m in marks)
    char_counts = sum_by_mark((b.mark, len(b.text)) for b in blocks)
    initial_levels = compute_levels(wraps_page)
    for max_level in (BoilerplateLevel.NAMED, BoilerplateLevel.INTRUDING):
        eligible = [i for i, level in enumerate(initial_levels) if level <= max_level]
        if body_indices := list(filter(is_body_text, eligible)):
            break
    _, title_idx = min(
        ((blocks[i].tag, i) for i in eligible if blocks[i].tag in HEADING_TAGS),
        default=("", -1),
    )
    lead_idx = next(
        (i for i in body_indices if i > title_idx),
        body_indices[0] if body_indices else None,
    )
    # If the title is inside a marked article, treat that as the main article even if its body is empty.
    if lead_idx is None or (
        title_idx >= 0
        and blocks[title_idx].in_article
        and not blocks[lead_idx].in_article
    ):
        return initial_levels, None
    body_chars = sum_by_mark(
        (blocks[i].mark, len(blocks[i].text)) for i in body_indices
    )
    paragraph_counts = sum_by_mark((blocks[i].mark, 1) for i in body_indices)
    title_or_lead_counts = sum_by_mark(
        (blocks[i].mark, 1) for i in (title_idx, lead_idx) if i >= 0
    )
    return (
        compute_levels(lambda mark: wraps_page(mark) or contains_article(mark)),
        lead_idx,
    )


def _find_comment_blocks(blocks: list[Block]) -> Iterator[int]:
    """Yield the indices of comment section headings and of the blocks that follow them in the same element."""
    depth = None
    for i, block in enumerate(blocks):
        if depth is not None and block.shared_depth < depth:
            depth = None
        if block.tag in HEADING_TAGS and _COMMENTS_HEADING.fullmatch(block.text):
            next_block = blocks[min(i + 1, len(blocks) - 1)]
            # A heading that is alone in its mark is a comment counter or a button, not the start of a section.
            if block.mark is None or block.mark in (
                next_block.mark,
                next_block.mark and next_block.mark.outer,
            ):
                depth = next_block.shared_depth
        if depth is not None:
            yield i


def _flag_blocks_outside_article(
    blocks: list[Block], lead_idx: int
) -> Iterator[BoilerplateLevel]:
    """Flag likely boilerplate outside a marked article.

    A heading after the article starts an unrelated section. A heading before it is treated as the site name if the
    article has its own title.
    """
    has_own_title = any(
        block.in_article and block.tag in HEADING_TAGS for block in blocks[:lead_idx]
    )
    is_unrelated = False
    for i, block in enumerate(blocks):
        starts_unrelated = block.tag in HEADING_TAGS and (i > lead_idx or has_own_title)
        is_unrelated = not block.in_article and (
            starts_unrelated or (is_unrelated and i > lead_idx)
        )
        yield BoilerplateLevel.HINTED if is_unrelated else BoilerplateLevel.NONE


def _has_marked_article(blocks: list[Block]) -> bool:
    """Check that article markup contains the title or a sizeable share of the text, since teasers use it too."""
    inside_chars = sum(
        len(block.text) - block.link_chars for block in blocks if block.in_article
    )
    outside_chars = sum(
        len(block.text) - block.link_chars for block in blocks if not block.in_article
    )
    return 4 * inside_chars > outside_chars or any(
        block.in_article and block.tag == "h1" for block in blocks
    )


def _resolve_ambiguous_blocks(
    blocks: list[Block], labels: list[BlockLabel]
) -> Iterator[bool]:
    """Yield whether each block is content, resolving ambiguous ones by their classified neighbours (second pass)."""
    depths = [block.shared_depth for block in blocks]
    prev_neighbours = _find_previous_classified(
        zip(blocks, labels, depths, strict=True)
    )
    next_neighbours = _find_previous_classified(
        zip(blocks[::-1], labels[::-1], [0, *depths[::-1]], strict=False)
    )[::-1]
    labelled = list(zip(blocks, labels, strict=True))
    has_prose = any(
        label is BlockLabel.CONTENT and block.tag != "h1" for block, label in labelled
    )
    has_article = any(
        block.in_article and label in (BlockLabel.CONTENT, BlockLabel.AMBIGUOUS)
        for block, label in labelled
    )
    for (block, label), before, after in zip(
        labelled, prev_neighbours, next_neighbours, strict=True
    ):
        if label is BlockLabel.DOUBTFUL:
            yield before.is_content and after.is_content
        elif label is not BlockLabel.AMBIGUOUS:
            yield label is BlockLabel.CONTENT
        elif before.is_content != after.is_content:
            yield _resolves_to_content(block, before, after)
        elif before.is_content or has_prose:
            yield before.is_content
        else:
            # On a page without prose, markup is the only signal for a block between two boilerplate blocks.
            yield block.in_article if has_article else block.tag in ("h1", "p")


def _find_previous_classified(
    labelled_blocks: Iterable[tuple[Block, BlockLabel, int]],
) -> list[_Neighbour]:
    """Return each block's nearest preceding classified block and the number of elements that enclose both.

    The page boundary counts as boilerplate.
    """
    neighbours = []
    previous = _Neighbour(False, 0, "")
    for block, label, shared_depth in labelled_blocks:
        if shared_depth < previous.shared_depth:
            previous = _Neighbour(previous.is_content, shared_depth, previous.tag)
        neighbours.append(previous)
        if label in (BlockLabel.CONTENT, BlockLabel.FURNITURE):
            previous = _Neighbour(label is BlockLabel.CONTENT, 1 << 30, block.tag)
    return neighbours


def _resolves_to_content(block: Block, before: _Neighbour, after: _Neighbour) -> bool:
    """Classify a block between content and boilerplate by DOM proximity, falling back to its own tag and text."""
    content, boilerplate = (before, after) if before.is_content else (after, before)
    if block.tag in HEADING_TAGS:
        return after.is_content and (
            block.tag == "h1" or content.shared_depth >= boilerplate.shared_depth
        )
    if content.shared_depth != boilerplate.shared_depth and boilerplate.tag:
        return content.shared_depth > boilerplate.shared_depth
    if (
        block.in_article
        and block.tag in (*_BODY_TEXT_TAGS, "li")
        and not _NOTICE_PATTERN.search(block.text)
    ):
        return True
    return block.tag == content.tag and (
        block.tag == "p" or block.text.endswith((".", "!", "?"))
    )
