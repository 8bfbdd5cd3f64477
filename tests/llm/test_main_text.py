"""Test main text extraction from HTML with and without semantic markup. All pages are synthetic."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskprep.frames import create_small_dataframe
from riskprep.llm import queries
from riskprep.llm.main_text import LineBlockExtractor, extract_main_text
from tests.llm.corpora import LONG_TEXT, collect_by_id, generate_text
from tests.support import read_table_rows

main_text = LineBlockExtractor().main_text
FIRST, SECOND, NOISE = (generate_text(Random(seed), 70) for seed in range(3))
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(40))
    + "</ul>"
)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND}"


def test_finds_article_in_plain_divs_by_text_density():
    header = f"<div>{MENU}</div><div>Buy one, get one free</div>"
    footer = f"<div><p>{NOISE[:130]}</p></div><div>{MENU}</div><div>All rights reserved</div>"
    assert main_text(f"<body>{header}<div>{BODY}</div>{footer}</body>") == ARTICLE


def test_keeps_headline_in_separate_div_and_short_paragraph_after_ad():
    page = f'<div><h1>Title</h1></div><div><p>{FIRST}<div class="ad"><div>Buy</div></div><p>End.</div><div>Imprint'
    assert main_text(page) == f"Title\n\n{FIRST}\n\nEnd."


def test_keeps_text_between_two_dense_blocks():
    blocks = ["Advert", FIRST, "Heading", SECOND, "Imprint"]
    assert main_text("".join(f"<div>{block}</div>" for block in blocks)) == "\n\n".join(
        blocks[1:4]
    )


@pytest.mark.parametrize(
    ("wrapper", "gap"),
    [
        ("article", MENU),
        ("article", "<article></article>"),
        ("main", MENU),
        ("main", "</div><div>"),
    ],
    ids=lambda value: value[:12],
)
def test_keeps_short_sections_of_long_article(wrapper, gap):
    blocks = [FIRST, generate_text(Random(3), 2000), SECOND]
    body = gap.join(f"<p>{block}</p>" for block in blocks)
    page = f"<div>{NOISE}</div><{wrapper}><div><h1>Title</h1>{body}</div></{wrapper}><div>{NOISE}</div>"
    assert main_text(page).split("\n\n") == ["Title", *blocks]


def test_removes_teasers_in_separate_article_elements():
    teaser = f"<article><p>{NOISE}</p></article>"
    long_paragraph = generate_text(Random(3), 2000)
    page = f"{teaser}<article><p>{long_paragraph}</p>{MENU}<p>{SECOND}</p></article>{teaser}"
    assert main_text(page).split("\n\n") == [long_paragraph, SECOND]


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{name}><p>@</p></{name}>"
            for name in (
                "nav",
                "aside",
                "footer",
                "form",
                "noscript",
                "style",
                "template",
            )
        ),
        *(
            f'<div class="{name}"><p>@</div>'
            for name in ("ad", "cookie-notice", "rightSidebar", "x comment_list")
        ),
        '<section id="comments"><article><p>@</p></article></section>',
        '<script>var end = "</p></div>"; // @</script>',
        "<!-- <p>@</p> -->",
        "<div hidden>@</div>",
        '<DIV STYLE="display: none">@</DIV>',
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_boilerplate_regardless_of_length_or_position(furniture, wrapper):
    furniture = furniture.replace("@", NOISE * 5)
    body = BODY.replace("<p>Short.", f"{furniture}<p>Short.")
    assert main_text(f"{furniture}<{wrapper}>{body}</{wrapper}>{furniture}") == ARTICLE


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x41; &lt;p&gt;\n\t c </p>", "a &lt; b éA <p> c"),
        ("<p>un<b>bro</b>ken <a href=x>link</a> 1 < 2", "unbroken link 1 < 2"),
        ("<p>one<br>line<br> <br>next<p>last", "one line\n\nnext\n\nlast"),
        ('<p title="a > b">text<img alt="x > y">', "text"),
        ('<p class="ad">Buy<p>News', "News"),
        (
            "<header>Site</header><article><header><h1><a href=x>Hi</a></h1></header>Yo</article>",
            "Hi\n\nYo",
        ),
        (f"<div>{NOISE}</div><article><h1>Hi</h1></article>", "Hi"),
        (f"<div>{FIRST}</div><article>Teaser</article>", FIRST),
        ('<form><div class="has-sidebar"><main>Inside</main></div></form>', "Inside"),
        (
            '<div id="sidebar-layout"><article class="comments-open"><h1>Hi</h1><p class="ad">Buy<p>Yo',
            "Hi\n\nYo",
        ),
        ("<form><h1>Hi</h1><p>Yo</p><button>Send</button></form>", "Hi\n\nYo"),
        ("<p>News</p><aside><article><h1>Teaser</h1></article></aside>", "News"),
        (f"<title>Only</title><nav>{MENU}</nav><footer>furniture</footer>", ""),
        ("plain text", "plain text"),
        ("before<script>never closed", "before"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:30],
)
def test_handles_markup_edge_cases(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "</p>", "<", "<a ", '<a b="', "<!--", "&", "<li><b>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert main_text(f"<p>{FIRST}</p>" + unit * 50_000) in (
        FIRST,
        f"{FIRST}\n\n{unit * 50_000}",
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& a!-",
                "<p",
                "</",
                "<div",
                "<br",
                "<a",
                "<nav",
                "<article",
                "<script",
            ]
        )
    )
)
@settings(deadline=None, database=None)
def test_arbitrary_markup_yields_whitespace_normalised_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_query_extracts_article_from_every_page(spark, medium_data):
    rows_by_id = collect_by_id(queries.page_texts(spark, medium_data), "page_id")
    for page in read_table_rows(medium_data, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected_text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert rows_by_id.pop(page["page_id"])[1:] == (
            page["url"],
            expected_text,
            len(expected_text),
        )
    assert not rows_by_id


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        (2, f"<p>{LONG_TEXT}", None),
        (3, "<p>😀", "old"),
        (3, "<p>😀", "old"),
    ]
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, html string, text string"
    )
    expected = [
        (page_id, page, (page or "").removeprefix("<p>")) for page_id, page, _ in rows
    ]
    assert extract_main_text(pages_df).collect() == expected
    assert extract_main_text(pages_df.filter("page_id > 9")).collect() == []
