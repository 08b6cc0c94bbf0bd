"""Test main-text extraction on synthetic HTML pages with various layouts."""

from math import e, log

import pytest

from millrace.llm.page_tree import parse_visible_nodes
from millrace.llm.text_density import (
    composite_density,
    extract_main_text,
    extract_main_blocks,
)
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpora import make_prose, table, with_conflicting_columns, words

TITLE = make_prose(1, 5)
FIRST = make_prose(2, 60)
SECOND = make_prose(3, 4)
THIRD = make_prose(4, 90)
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in words(5, 12))
    + "</ul>"
)
NOISE = make_prose(6, 14)
CHATTER = "".join(
    f"<div><p>{make_prose(seed, 120)}</p></div>" for seed in range(10, 16)
)

LAYOUTS = {
    "declared": f"""<header><h1>Site</h1>{LINKS_HTML}</header><main><article><header><h1>{TITLE}</h1></header>{ARTICLE_HTML}
        <footer>{NOISE}</footer><section id="comments">{CHATTER}</section></article><aside>{CHATTER}</aside></main>""",
    "class names": f"""<div class="page has-sidebar"><div id="cookieNotice">{NOISE}</div><div class="post">
        <h1>{TITLE}</h1><p>{FIRST}<div class="ad-slot">{NOISE}</div><p>{SECOND}<p>{THIRD}
        <form><label>{NOISE}</label></form></div><div class="reader_comments">{CHATTER}</div></div>""",
    "no hints": f"""<div>{LINKS_HTML}</div><div>{NOISE}</div><div><div><h1>{TITLE}</h1>{ARTICLE_HTML}{LINKS_HTML}</div>
        <div><h3>More</h3>{LINKS_HTML}<p>{NOISE}</p></div></div><p>{NOISE}</p>""",
    "table": f"""<table><tr><td>{NOISE}<tr><td>{LINKS_HTML}<td><h2>{TITLE}</h2>{FIRST}<br><br>{SECOND}<br>{THIRD}
        <tr><td>{NOISE}</table>""",
    "split": f"""{LINKS_HTML}<div><h1>{TITLE}</h1><div class="part"><p>{FIRST}</p></div>
        <div><a href="/buy">{NOISE}</a></div><div class="part"><p>{SECOND}</p><p>{THIRD}</p></div></div>""",
    "wrapped in a form": f"<form><div>{LINKS_HTML}</div><div><h1>{TITLE}</h1>{ARTICLE_HTML}</div></form>",
    "unclosed": f"<nav>{LINKS_HTML}</nav><article><h1>{TITLE}</h2><p><b>{FIRST}<br><p>{SECOND}</i><p>{THIRD}</div><a hre",
    "hidden": f"""<title>{NOISE}</title><style>p {{}}</style><script>a = "</p><p>{NOISE}"</script><!-- <p>{NOISE} -->
        <div><h1>{TITLE}</h1><p hidden>{NOISE}</p><div style="display: none">{CHATTER}</div>{ARTICLE_HTML}<![x]></div>""",
    "bare comments": f"{LINKS_HTML}<div><h1>{TITLE}</h1>{ARTICLE_HTML}</div><div>{CHATTER}</div>",
    "body beside the article": f"""{LINKS_HTML}<article><h1>{TITLE}</h1><p>{FIRST}</p></article>
        <div><p>{SECOND}</p><p>{THIRD}</p></div><div>{NOISE}</div>""",
    "body beside main": f"{LINKS_HTML}<main><article><h1>{TITLE}</h1></article></main><div>{ARTICLE_HTML}</div>{LINKS_HTML}",
    "teasers": f"""<article><h1>{TITLE}</h1><div>{ARTICLE_HTML}</div></article>
        <div><article><h2><a href="/a">{NOISE}</a></h2>{CHATTER}</article></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_main_blocks(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == [
        TITLE,
        FIRST,
        SECOND,
        THIRD,
    ]


def test_extracts_short_article_surrounded_by_boilerplate():
    boilerplate = f"<div>{NOISE}</div>" * 3
    assert extract_main_blocks(
        f"{boilerplate}{LINKS_HTML}<div><h1>{TITLE}</h1><p>{make_prose(7, 15)}</div>{boilerplate}"
    ) == [TITLE, make_prose(7, 15)]
    assert extract_main_blocks(f"{LINKS_HTML}<h1>{TITLE}</h1>{boilerplate}") == [
        TITLE,
        *[NOISE] * 3,
    ]


def test_density_is_characters_per_tag_adjusted_for_links():
    body, block, *_ = parse_visible_nodes(
        f"<div><p>{'x' * 50}<a href=/>{'y' * 10}</a></p></div><p>{'z' * 40}</p>"
    )
    base = log(60 / 50 * 10 + 10 / 100 * 60 + e)
    assert composite_density(block, body) == pytest.approx(
        60 / 2 * log(60 / 10 * 2 / 1, base)
    )


def test_handles_inline_tags_html_entities_and_whitespace():
    html = "<p>\n A &amp;amp; B&#233;&#x1F600; &lt;i&gt;\t un<b>broken</b> <a href=/>link</a>. </p><p> </p><p>Next</p>"
    assert extract_main_blocks(html) == ["A &amp; Bé😀 <i> unbroken link.", "Next"]
    assert extract_main_blocks(f"&#{'0' * 5000}65;&#{'9' * 5000};") == ["A\ufffd"]


@pytest.mark.parametrize(
    "html",
    [
        "",
        "<html>",
        LINKS_HTML,
        f"<nav>{LINKS_HTML}</nav><article></article><footer>{NOISE}",
    ],
)
def test_page_without_article_returns_no_blocks(html):
    assert extract_main_blocks(html) == []


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_blocks("<div>" * 20_000 + FIRST + "</span>" * 20_000) == [FIRST]
    assert extract_main_blocks(f"<p><b>{SECOND}" * 20_000) == [SECOND] * 20_000


def test_extracts_text_for_every_row_without_shuffle(spark):
    rows = [
        (None, "u", "bare 😀"),
        (1, None, None),
        (2, "v", "<p>twice"),
        (2, "v", "<p>twice"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    result = extract_main_text(pages_df.withColumn("text", pages_df["url"]))
    assert collect_rows(result) == [
        (None, "u", "bare 😀", 6),
        (1, None, "", 0),
        (2, "v", "twice", 5),
        (2, "v", "twice", 5),
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []
