"""HTML parsing into blocks of visible text, each annotated with metadata from its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from muster.llm.page_marks import Mark, get_markup_hints

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML element categories: block-level, void (no end tag) and non-content (excluded from the extracted text).
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_CONTAINER_TAGS = _BLOCK_TAGS - HEADING_TAGS - {"body"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Block:
    """A block of visible text. ``shared_depth`` is the number of ancestors it shares with the previous block."""

    text: str
    tag: str
    link_chars: int
    shared_depth: int
    mark: Mark | None
    in_article: bool


@dataclass
class _Element:
    tag: str
    block_tag: str = "body"
    unseen: bool = False
    link: bool = False
    mark: Mark | None = None
    in_article: bool = False


def parse_text_blocks(html: str) -> tuple[list[Block], list[Mark]]:
    """Return the non-empty blocks in document order, and all marks with ancestors before descendants.

    Character references are decoded, and whitespace is collapsed to single spaces.
    """
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, but some versions of the parser raise on it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks, list(parser.marks.values())


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.marks: dict[tuple, Mark] = {}
        self.open = [_Element("")]
        self.open_counts = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.shared_depth = 0
        self.after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.open[-1].block_tag == implied_end_tag:
                    self.handle_endtag(implied_end_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br" and self.after_break:
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
            self.after_break = True
        if tag not in _VOID_TAGS:
            self.open.append(self.opened(tag, dict(attrs)))
            self.open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open_counts[tag]:
            closed_tag = self.open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
            self.open.pop()
            self.open_counts[closed_tag] -= 1
            self.shared_depth = min(self.shared_depth, len(self.open))
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.unseen:
            self.pieces.append(data)
            self.after_break = self.after_break and data.isspace()
            if element.link:
                self.link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            element = self.open[-1]
            self.blocks.append(
                Block(
                    text,
                    element.block_tag,
                    self.link_chars,
                    self.shared_depth,
                    element.mark,
                    element.in_article,
                )
            )
            self.shared_depth = len(self.open)
        self.pieces, self.link_chars = [], 0

    def opened(self, tag: str, attrs: dict) -> _Element:
        parent = self.open[-1]
        mark = parent.mark
        in_article = parent.in_article
        is_hidden = parent.unseen or tag in _NON_CONTENT_TAGS
        if attrs and tag not in ("html", "body"):
            is_hidden = (
                is_hidden
                or "hidden" in attrs
                or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
            )
        if tag in _CONTAINER_TAGS and (attrs or tag not in ("p", "li")):
            classes = f"{attrs.get('class') or ''} {attrs.get('itemprop') or ''}"
            signature = (tag, classes, attrs.get("id") or "", attrs.get("role") or "")
            hints = get_markup_hints(*signature, in_article)
            in_article |= hints.is_article
            if hints.suspicion:
                mark = self.marks.setdefault((mark, *signature), Mark(hints, mark))
        if mark and tag in ("h1", "main"):
            mark.has_title = True
        in_link = parent.link or (tag == "a" and "href" in attrs)
        return _Element(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block_tag,
            is_hidden,
            in_link,
            mark,
            in_article,
        )
