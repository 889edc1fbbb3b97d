"""Test main text extraction on synthetic pages, with and without semantic markup."""

import random

import pytest

from muster.llm.main_text import STOP_WORDS, extract_main_text, extract_page_text
from muster.operators.small import create_local_df
from tests.builders import rows
from tests.llm.corpus import add_passthrough_columns, collect_and_check_passthrough

FIRST_PARAGRAPH = "The river rose in the night, and by the morning it had covered the road that leads from the mill to the town."
SECOND_PARAGRAPH = "It was not until the end of the week that the water fell and the people of the valley were able to go home."
ASIDE = "This is the kind of long and wordy text that is found in the margins of a page and that is not a part of it."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
TEASER = '<article><h3><a href="/bridge">Bridge</a></h3><p>Also today: a new bridge.</p></article>'
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Nobody slept.</p><h2>After</h2><p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
ARTICLE_HTML = f"<h1>Flood</h1>{BODY}"
COMMENTS = f'<div id="comments">{f"<p>{ASIDE}</p>" * 9}</div>'
EXPECTED_TEXT = (
    f"Flood\n{FIRST_PARAGRAPH}\nNobody slept.\nAfter\n{SECOND_PARAGRAPH}\nThe end."
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}<aside>{ASIDE}</aside>
        </article><section id="comments"><article><p>{ASIDE}</p></article></section></main><footer>{ASIDE}</footer>""",
    "classes": f"""<body class="sidebar-left"><div id="cookieBar">{ASIDE}</div><div class="page has-sidebar">{ARTICLE_HTML}
        <div class="ad-slot">{ASIDE}</div></div><div class="sidebar"><p>{ASIDE}</p></div>""",
    "bare": f"""<div>{MENU}<div>Welcome back</div></div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU}<p>Since 1999</p>
        <div>{"flood river town mill road " * 8}</div><p>We use cookies. {ASIDE}</p></div>""",
    "table": f"<table><tr><td>{MENU}Today<td>{ARTICLE_HTML}<td>Weather{MENU}</table>",
    "comments": f"<div>{ARTICLE_HTML}</div><div><h3>2 comments</h3><div><p>{ASIDE}</p></div><div><p>Me too.</p></div></div>",
    "wrapped in a form": f"<form>{MENU}<div>{ARTICLE_HTML}</div><select><option>One</select><button>Go</button></form>",
    "teasers": f"<div>{ARTICLE_HTML}</div><div>{MENU}<article><p>Also today.</p></article></div>",
    "many teasers": f"<div>{ARTICLE_HTML}</div><div>{TEASER * 5}</div>",
    "notices in main": f"""<main><div>{MENU}<div>Welcome back</div>{MENU}</div><div>{ARTICLE_HTML}</div>
        <div><p>We use cookies. {ASIDE}</p>{MENU}</div></main>""",
    "hidden": f"""<title>Site</title><script>"<p>{ASIDE}"</script><!-- {ASIDE} --><![if x]><p hidden>{ASIDE}</p>{ARTICLE_HTML}
        <div style="display: none">{ASIDE}</div><form><label>{ASIDE}</label></form><a href="/cut""",
    "a body that can be shared": f'{MENU}<h1>Flood</h1><div class="entry-content share-enabled">{BODY}</div>{COMMENTS}',
    "a body without adverts": f'{MENU}<h1>Flood</h1><div class="post-body ad-free">{BODY}</div>{COMMENTS}',
    "a body that adverts pay for": f'{MENU}<h1>Flood</h1><div class="text ad-supported">{BODY}</div>{COMMENTS}',
    "wrapped for a sticky footer": f"""<div class="sticky-footer-wrap">{MENU}<div><h2>Flood</h2>{BODY}</div>
        <div class="comments-area">{f"<p>{ASIDE}</p>" * 9}</div></div>""",
    "outweighed by posts of others": f"<div>{ARTICLE_HTML}</div>"
    + f'<div class="related post">{ASIDE}</div><div class="comment post">{ASIDE}</div>'
    * 9,
    "open for comments": f'<h1>Site</h1><article class="post comments-open"><h2>Flood</h2>{BODY}</article>{COMMENTS}',
    "wrapped with its sidebar": f"""{MENU}<h1>Flood</h1><div class="content-sidebar-wrap"><div>{BODY}</div>
        <div class="sidebar"><p>{ASIDE}</p></div></div>{COMMENTS}""",
    "a form with a lesser title": f"<form>{MENU}<div><h2>Flood</h2>{BODY}</div><footer>{ASIDE}</footer></form>",
    "a widget for each paragraph": "<h1>Flood</h1>"
    + BODY.replace("<p>", '<div class="widget"><p>').replace("</p>", "</p></div>"),
    "what readers say": f"<article>{ARTICLE_HTML}</article><h3>What readers say</h3><div><p>{ASIDE}</p></div><p>Me too.</p>",
    "interrupted by furniture": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody slept.</p><h2>After</h2>
        <div class="ad">{ASIDE}</div><div class="notice">{ASIDE}</div><p>{SECOND_PARAGRAPH}</p><p>The end.</p></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_short_block_is_classified_by_its_neighbours():
    assert (
        extract_page_text(
            f"<div>{FIRST_PARAGRAPH}</div><div>Note</div><div>{SECOND_PARAGRAPH}</div>"
        )
        == f"{FIRST_PARAGRAPH}\nNote\n{SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(f"{MENU}<div>Note</div>{MENU}<div>{SECOND_PARAGRAPH}</div>")
        == SECOND_PARAGRAPH
    )


def test_keeps_prose_that_continues_after_article_element():
    page = f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></article><div><p>{SECOND_PARAGRAPH}</p></div>{MENU}"
    assert extract_page_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_link_heavy_sentence_and_section_with_boilerplate_id_only_between_prose():
    linked_sentence = (
        '<p>See <a href="/report">the full report of the river authority</a>.</p>'
    )
    section = (
        f'<section id="related-work"><h2>Related work</h2><p>{ASIDE}</p></section>'
    )
    expected_middle = (
        f"See the full report of the river authority.\nRelated work\n{ASIDE}"
    )
    assert (
        extract_page_text(
            f"<p>{FIRST_PARAGRAPH}</p>{linked_sentence}{section}<p>{SECOND_PARAGRAPH}</p>"
        )
        == f"{FIRST_PARAGRAPH}\n{expected_middle}\n{SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(f"{ARTICLE_HTML}{linked_sentence}{section}{MENU}")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("body, text", [("", "Flood"), ("<p>Soon</p>", "Flood\nSoon")])
def test_does_not_fall_back_to_boilerplate_when_article_is_short_or_missing(body, text):
    boilerplate = "".join(
        f'<div class="{name}"><p>{ASIDE}</p><p>{ASIDE}</p></div>'
        for name in ("sidebar", "promo-box")
    )
    assert (
        extract_page_text(f"<article><h1>Flood</h1>{body}</article>{boilerplate}")
        == text
    )


def test_detects_prose_by_sentences_when_language_has_no_stop_word_list():
    russian = "Ночью река поднялась и к утру затопила дорогу от мельницы. Только через неделю жители смогли вернуться."
    page = f"{MENU}<h1>Потоп</h1><div>{russian}</div><div>{russian}</div>{MENU}<div>{'река город мост ' * 9}</div>"
    assert extract_page_text(page) == f"Потоп\n{russian}\n{russian}"


def extract_reference_text(blocks: list[tuple[str, bool]]) -> list[str]:
    """Given ``(text, is_link)`` blocks, return the text of prose blocks and of short blocks with prose on both sides."""

    def classify_block(text: str, is_link: bool) -> bool | None:
        if len(text) < 100 and not is_link:
            return None
        return not is_link and sum(
            word in STOP_WORDS for word in text.lower().split()
        ) >= 0.15 * len(text.split())

    labels = [classify_block(*block) for block in blocks]

    def find_nearest_label(candidates: list) -> bool:
        return next((label for label in candidates if label is not None), False)

    return [
        text
        for index, (text, _) in enumerate(blocks)
        if find_nearest_label(labels[index::-1]) and find_nearest_label(labels[index:])
    ]


@pytest.mark.parametrize("seed", range(60))
def test_random_layouts_match_two_pass_reference_for_any_article_wrapper(seed):
    rng = random.Random(seed)
    link = ("More news", True)
    keywords = (" ".join(["flood"] * 30), False)

    def generate_boilerplate() -> list:
        return [
            link,
            *rng.choices([link, keywords, ("Weather", False)], k=rng.randrange(5)),
            link,
        ]

    def render_html(blocks: list, tag: str) -> str:
        return "".join(
            f"<{tag}>{f'<a href=x>{text}</a>' if is_link else text}</{tag}>"
            for text, is_link in blocks
        )

    article_blocks = [
        (text, False)
        for text in [
            FIRST_PARAGRAPH,
            *rng.choices([ASIDE, "Nobody slept.", "After"], k=seed % 7),
            SECOND_PARAGRAPH,
        ]
    ]
    header_blocks = generate_boilerplate()
    footer_blocks = generate_boilerplate()
    article_html = render_html(article_blocks, rng.choice(["p", "div"]))
    css_classes = [
        "page",
        "social",
        "widget Blog",
        "content-sidebar-wrap",
        "entry share-enabled",
        "post comments-open",
    ]
    for _ in range(rng.randrange(4)):
        tag = rng.choice(["div", "section", "article", "form"])
        article_html = (
            f'<{tag} class="{rng.choice(css_classes)}">{article_html}</{tag}>'
        )
    page = (
        render_html(header_blocks, "div")
        + article_html
        + render_html(footer_blocks, "div")
    )
    assert extract_page_text(page).split("\n") == extract_reference_text(
        header_blocks + article_blocks + footer_blocks
    )


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = "<article><p>\n Zo&euml;&nbsp; <b>&amp;lt;<i>b</b>o&#x1F600;<br>c<br> <br>d</span><p>1 < 2 <a href=x>e</a> f"
    assert extract_page_text(page) == "Zoë &lt;bo😀 c\nd\n1 < 2 e f"


def test_returns_one_row_per_edge_case_page(spark):
    deeply_nested_html = "<article>" + f"<div><b>{FIRST_PARAGRAPH}" * 20_000
    pages = [
        (1, None),
        (2, ""),
        (3, MENU),
        (None, ARTICLE_HTML),
        (5, ARTICLE_HTML),
        (5, ARTICLE_HTML),
        (6, deeply_nested_html),
    ]
    actual = collect_and_check_passthrough(
        extract_main_text(
            add_passthrough_columns(
                create_local_df(spark, pages, "page_id long, html string"), "text"
            )
        )
    )
    assert [row["text"] for row in actual] == [
        "",
        "",
        "",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert rows(extract_main_text(create_local_df(spark, [], "html string"))) == []
