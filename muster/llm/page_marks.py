"""Classify HTML elements as boilerplate or article content from their tags and attributes, with a confidence level."""

import re
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# Tags that indicate boilerplate. <form> is excluded because some pages are wrapped entirely in one.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Keywords in classes, ids and roles that indicate prose-like boilerplate, other boilerplate, and article content.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts comment commentlist comments consent contentinfo cookie "
    "cookies copyright disqus footer gdpr newsletter promo replies reply respond sponsor sponsored subscribe".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs complementary dialog discussion foot login masthead menu menubar modal nav "
    "navbar navigation notice pager pagination popup related search share sharing sidebar signup social toolbar topbar "
    "widget".split()
)
_ARTICLE_WORDS = frozenset("article blog content entry main post story".split())

_ARTICLE_NAME_PATTERN = re.compile(
    r"article|(?:article|entry|post|story)[-_]*(?:body|content|text)", re.IGNORECASE
)
# Modifier classes such as has-sidebar or tag-cookies describe an element's properties, not its type.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:has|no|with|without|is|tag|category)[-_]")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BoilerplateLevel(IntEnum):
    """How strongly the markup indicates that an element is boilerplate."""

    NONE = 0
    # A boilerplate keyword in an id or a compound name such as "related-work", or alongside an article name.
    HINTED = 1
    # A class such as "sidebar", or a form.
    NAMED = 2
    # A compound name with a keyword for comments, ads or notices, which are boilerplate even if they read like prose.
    INTRUDING = 3
    # An exact match on a strong keyword, or a tag such as <nav>.
    FIRM = 4


class MarkupHints(NamedTuple):
    """A start tag's boilerplate level and its strong (``is_article``) and weak (``hints_article``) article signals."""

    suspicion: BoilerplateLevel
    is_article: bool
    hints_article: bool


@dataclass(eq=False)
class Mark:
    """Boilerplate candidates with the same tag and name under ``outer``, and whether they contain a page title."""

    statement: MarkupHints
    outer: "Mark | None"
    has_title: bool = False


def get_markup_hints(
    tag: str, classes: str, element_id: str, role: str, in_article: bool
) -> MarkupHints:
    """Classify an element from its tag and attributes. A header is boilerplate only outside an article."""
    page_header = None if in_article else "header"
    names = [
        name
        for name in f"{classes} {role} {element_id}".split()
        if not _MODIFIER_PREFIX_PATTERN.match(name)
    ]
    token_sets = [
        {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)} for name in names
    ]
    matches = {
        word
        for words in token_sets
        for word in words
        if word in _BOILERPLATE_WORDS or word == page_header
    }
    is_article = (
        tag in ("article", "main")
        or role == "main"
        or any(map(_ARTICLE_NAME_PATTERN.fullmatch, names))
    )
    has_article_name = any(
        words & _ARTICLE_WORDS and not words & matches for words in token_sets
    )

    if (
        tag in _BOILERPLATE_TAGS
        or tag == page_header
        or not _STRONG_BOILERPLATE_WORDS.isdisjoint(map(str.lower, names))
    ):
        level = BoilerplateLevel.FIRM
    elif matches & _STRONG_BOILERPLATE_WORDS and not has_article_name:
        level = BoilerplateLevel.INTRUDING
    elif tag == "form" or matches.intersection(f"{classes} {role}".lower().split()):
        level = BoilerplateLevel.NAMED
    else:
        level = BoilerplateLevel.HINTED if matches else BoilerplateLevel.NONE
    return MarkupHints(level, is_article, is_article or has_article_name)
