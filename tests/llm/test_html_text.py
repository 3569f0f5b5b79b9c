"""Tests for HTML main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    append_source_file,
    create_df,
    get_physical_plan,
    records,
)
from txlake.llm import html_text, queries
from txlake.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    ExtractionConfig,
    extract_main_text,
    inherit,
    extract_page_text,
)
from txlake.llm.tables import SCHEMAS

LONG_TEXT = " ".join(
    [
        "The river is slow in the summer, and it is then that the boats come to the old town."
    ]
    * 3
)
MEDIUM_TEXT = (
    "It was one of the last of the ferries that went over to the island in the winter."
)
KEYWORDS = (
    "ferry tickets harbour island timetable prices booking discount luggage parking weather tides "
    * 3
)
MENU_HTML = "<div><a href='/'>Home</a> | <a href='/news'>News</a> | <a href='/about'>About us</a></div>"
OTHER_LONG_TEXT = LONG_TEXT.replace("river", "reader")
ARTICLE_HTML = f"<h1>Boats</h1><p>{LONG_TEXT}<p>{MEDIUM_TEXT}<p>So."
LINKS_HTML = f"<div><a href='/a'>{MEDIUM_TEXT}</a> <a href='/b'>{LONG_TEXT}</a></div>"

# Page layouts with misleading or non-semantic markup, each paired with its expected output lines.
LAYOUTS = {
    "teaser in an article": (
        f"<main>{ARTICLE_HTML}<article><h2>Next</h2><p>{OTHER_LONG_TEXT}</article></main><article><p>{OTHER_LONG_TEXT}</article>",
        ["Boats", LONG_TEXT, MEDIUM_TEXT, "So."],
    ),
    "comment in an article": (
        f"<div class='post'>{ARTICLE_HTML}</div><article><p>Ana wrote:<p>{OTHER_LONG_TEXT} {OTHER_LONG_TEXT}</article>",
        ["Boats", LONG_TEXT, MEDIUM_TEXT, "So."],
    ),
    "lead apart from the body": (
        f"{MENU_HTML}<div><h1>Boats</h1><p>{MEDIUM_TEXT}</div><div><div>{f'<p>{LONG_TEXT}' * 6}</div></div>{MENU_HTML}",
        ["Boats", MEDIUM_TEXT, *[LONG_TEXT] * 6],
    ),
    "title apart from the article": (
        f"{MENU_HTML}<h1>Boats</h1><article><p>{LONG_TEXT}<p>So.</article>",
        ["Boats", LONG_TEXT, "So."],
    ),
    "two plain halves": (
        f"{MENU_HTML}<div><p>{LONG_TEXT}<p>{LONG_TEXT}</div><div><p>{LONG_TEXT}<p>So.</div><div>Top</div>",
        [LONG_TEXT, LONG_TEXT, LONG_TEXT, "So."],
    ),
    "ids made from titles": (
        f"""<article>{ARTICLE_HTML}<section id="related-work"><p>{MEDIUM_TEXT}</section><h2 id="social-history">Then</h2><p>{LONG_TEXT}
        <div id="related-posts"><p>{OTHER_LONG_TEXT}</div></article>""",
        ["Boats", LONG_TEXT, MEDIUM_TEXT, "So.", MEDIUM_TEXT, "Then", LONG_TEXT],
    ),
    "unnamed notices": (
        f"<article>{ARTICLE_HTML}{MENU_HTML}<div>Advertisement</div><div>Print</div><div>© {MEDIUM_TEXT}</div></article>",
        ["Boats", LONG_TEXT, MEDIUM_TEXT, "So."],
    ),
    "a form around the page": (
        f"<form>{MENU_HTML}<div>{ARTICLE_HTML}</div></form>",
        ["Boats", LONG_TEXT, MEDIUM_TEXT, "So."],
    ),
    "bare blocks": (
        "".join(
            f"<div>{block}</div>"
            for block in (
                LONG_TEXT,
                "Why?",
                LONG_TEXT,
                KEYWORDS,
                LONG_TEXT,
                LINKS_HTML,
                LONG_TEXT,
                "To the top",
            )
        ),
        [LONG_TEXT, "Why?", LONG_TEXT, LONG_TEXT, LONG_TEXT],
    ),
}


def test_query_extracts_main_text_from_misleading_layouts(spark, tmp_path):
    pages = [
        (page_id, name, page)
        for page_id, (name, (page, _)) in enumerate(LAYOUTS.items())
    ]
    append_source_file(tmp_path, "pages", create_arrow_table(pages, SCHEMAS["pages"]))
    actual = {
        row["url"]: row["text"].split("\n")
        for row in records(queries.html_extraction(spark, str(tmp_path)))
    }
    assert actual == {name: lines for name, (_, lines) in LAYOUTS.items()}


@pytest.mark.parametrize(
    "rules",
    [
        ExtractionConfig(few_stop_words=0, many_stop_words=0),
        ExtractionConfig(short=0, long=0),
        ExtractionConfig(most_links=1, most_links_in_prose=1),
    ],
)
def test_disabling_any_block_rule_changes_output(rules):
    assert any(
        extract_page_text(page, rules).split("\n") != lines
        for page, lines in LAYOUTS.values()
    )


def test_disabling_label_inheritance_drops_short_blocks_within_article(monkeypatch):
    monkeypatch.setattr(
        html_text, "inherit", lambda labels, _: [label == GOOD for label in labels]
    )
    assert extract_page_text(f"<article>{ARTICLE_HTML}</article>").split("\n") == [
        "Boats",
        LONG_TEXT,
        MEDIUM_TEXT,
    ]


def test_page_without_semantic_markup_uses_block_classification():
    blocks = [
        "Sign in",
        MENU_HTML,
        "Tuesday",
        "<h2>Boats</h2>",
        LONG_TEXT,
        "Why?",
        LONG_TEXT,
        MEDIUM_TEXT,
        "Print",
        KEYWORDS,
        MEDIUM_TEXT,
        MENU_HTML,
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_page_text(page).split("\n") == [
        "Boats",
        LONG_TEXT,
        "Why?",
        LONG_TEXT,
        MEDIUM_TEXT,
    ]


@pytest.mark.parametrize(
    "article",
    [
        ["Boats", "Why?", LONG_TEXT, KEYWORDS.strip(), "So."],
        ["Boats", MEDIUM_TEXT, "So."],
    ],
)
def test_untagged_article_keeps_short_boundary_blocks_and_drops_surrounding_text(
    article,
):
    title, *paragraphs = article
    page = f"""<form><div class="x1">{MENU_HTML}<p>Sign in</p></div><main><div><div class="x2"><h1>{title}</h1>
        <p>{"<p>".join(paragraphs)}<div>Print</div></div><div class="x3"><div><p>Ana wrote:<p>{LONG_TEXT}</div>
        <div><p>{LONG_TEXT}</div></div></div></main><div>{LONG_TEXT}</div></form>"""
    assert extract_page_text(page).split("\n") == article
    assert (
        extract_page_text(page.replace("main>", "div>").replace("form>", "div>")).split(
            "\n"
        )
        == article
    )


def test_keeps_article_inside_wrapper_with_sidebar_class():
    page = f"""<div class="layout sidebar-left"><article><h1>Boats</h1><p>So.&#{"9" * 5_000};</article>
        <aside><article>{LONG_TEXT}</article></aside></div>"""
    assert extract_page_text(page) == "Boats\nSo.\ufffd"


def test_keeps_all_sections_of_article():
    page = f"{MENU_HTML}<div><section><p>{LONG_TEXT}<p>One.</section><section><h2>More</h2><p>{MEDIUM_TEXT}</section></div><p>Top"
    assert extract_page_text(page).split("\n") == [
        LONG_TEXT,
        "One.",
        "More",
        MEDIUM_TEXT,
    ]


def test_removes_boilerplate_that_resembles_prose():
    page = f"""<html><head><title>{LONG_TEXT}</title><style>p {{}}</style><script>var end = "</p>";</script></head>
        <body class="has-sidebar"><header><p>{LONG_TEXT}</p></header><div id="cookie-notice">{LONG_TEXT}</div><main>
        <article><header><h1><a href="#">Title</a></h1></header><p>One &amp; <b>t</b>wo&#33;<br>Three\n\t four
        <div class="ad">{LONG_TEXT}</div><p>Short.<span hidden>unseen</span><ul><li>first<li>second</ul>{MENU_HTML}
        <p>{KEYWORDS}</p><form><p>{LONG_TEXT}</form><section class="comments"><article>{LONG_TEXT}</article></section></article>
        <p>{LONG_TEXT}</p></main><aside>{LONG_TEXT}</aside><footer>{LONG_TEXT}"""
    assert extract_page_text(page).split("\n") == [
        "Title",
        "One & two! Three four",
        "Short.",
        "first",
        "second",
        KEYWORDS.strip(),
    ]


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ([GOOD, SHORT, SHORT, GOOD], [1, 1, 1, 1]),
        ([BAD, SHORT, NEAR_GOOD, BAD], [0, 0, 0, 0]),
        ([GOOD, SHORT, NEAR_GOOD, SHORT, BAD], [1, 1, 1, 0, 0]),
        ([SHORT, NEAR_GOOD, SHORT, GOOD, SHORT], [0, 1, 1, 1, 0]),
    ],
)
def test_ambiguous_blocks_inherit_neighbour_labels(labels, kept):
    assert inherit(labels, BAD) == kept


@given(
    st.lists(
        st.sampled_from(
            [
                *"< > </ <! <![x <!-- <p> <a </a> <div> </div> <article> &# 9 x".split(),
                " ",
            ]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows(spark):
    nested_page = "<div>" * 20_000 + LONG_TEXT
    long_page = f"<p>{LONG_TEXT}" * 5_000
    pages = [
        (1, None),
        (2, ""),
        (3, MENU_HTML),
        (4, nested_page),
        (4, nested_page),
        (None, long_page),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, pages, "page_id bigint, html string")
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", pages_df["row"]))
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, LONG_TEXT),
        (4, LONG_TEXT),
        (None, "\n".join([LONG_TEXT] * 5_000)),
    ]
    assert_same_rows(extracted_df.select("page_id", "text"), expected)
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert records(extract_main_text(pages_df.limit(0))) == []


def test_query_returns_each_article(spark, tables):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in read_table_rows(tables, "pages")
    ]
    assert_same_rows(queries.html_extraction(spark, tables), expected)
    for page, (*_, text, _) in zip(read_table_rows(tables, "pages"), expected):
        non_semantic_html = re.sub(
            r'(?<=[</])(article|nav|footer|div class="ad")>', "div>", page["html"]
        )
        assert extract_page_text(non_semantic_html) == text
