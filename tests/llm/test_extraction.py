"""Tests that wrapper induction separates site boilerplate from article text, using synthetic pages."""

import html
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.articles import extract_article_texts
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.html_tree import TEXT, parse_page
from tallyhouse.llm.wrappers import induce_wrapper
from tests.llm.corpora import (
    prose,
    read_parquet_rows,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
TERMS_TEXT = prose(77, 150)

PAGE_TEMPLATES = {
    "semantic": """<html><head><title>{title}</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
        <nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{paragraphs}<div class="ad-slot">{advert}</div>
        <footer>Filed under {advert}</footer></article><section id="comments">{comments}</section></main>
        <aside><p>{advert}</aside><form><label>Mail</label><input></form><footer>{terms}</footer>""",
    "unnamed": """<div class="x1"><p>{terms}</div><div class="k">{menu}</div><div class="w"><div class="m">
        <h1>{title}</h1>{paragraphs}<p>Thank you for reading us.</p></div><div class="c">{comments}</div></div>
        <div class="z">{advert}</div><script>document.write("<p>{advert}</p>")</script>""",
    "tables": """<table><tr><td colspan=2>{terms}<tr><td>{menu}<td><h2>{title}</h2>{broken}<td>{advert}</table>""",
    "wrapped": """<form id="page"><div class="sidebar-layout"><div class="post"><h1>{title}</h1>
        <div class="entry">{divisions}</div></div><div class="sidebar">{advert}</div></div></form>
        <div class="cookieBanner">{advert}</div><p style="display: none">{advert}""",
    "interrupted": """<div><h1>Site</h1><p>{advert}</div><div class="post tag-social"><h1>{title}</h1>
        {interrupted}</div><div><p>{advert}<p>{terms}</div>""",
    "discussed": """<div><h1>{title}</h1>{paragraphs}<div><h3>12 Comments</h3>{comments}</div></div>""",
    "sections": """<div>{menu}</div><div id="story"><h1>{title}</h1>{sections}</div><div><p>{terms}</div>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    title = prose(seed, 5)
    lines = [prose(100 * seed + i, 25) + " <&>" for i in range(1 + seed % 6)]
    html_lines = [
        re.sub(
            r"(\w+), (\w+)",
            r"<b>\1</b>,\n <a href='/'>\2</a>",
            html.escape(line),
            count=1,
        )
        for line in lines
    ]
    comments = (
        f"<div><span>{prose(seed + i, 1)}</span><p>{prose(seed * i + 7, 20)}</div>"
        for i in range(seed % 9)
    )
    page_html = PAGE_TEMPLATES[layout].format(
        title=title,
        paragraphs="".join(f"<p>{line}" for line in html_lines),
        broken="<br><br>".join(html_lines),
        divisions="".join(f"<div>{line}</div>" for line in html_lines),
        interrupted=f"<div>{prose(seed + 6000, 6)}</div>".join(
            f"<div class=part><p>{line}</div>" for line in html_lines
        ),
        sections="".join(f"<section><p>{line}</p></section>" for line in html_lines),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{i}'>{prose(seed + i, 2)}</a>" for i in range(3 + seed % 4)
        )
        + "</ul>",
        advert=prose(seed + 5000, 8),
        comments="".join(comments),
        terms=TERMS_TEXT,
    )
    return page_html, " ".join(" ".join([title, *lines]).split())


def extract_texts(*pages: str) -> list[str]:
    return extract_article_texts(list(map(parse_page, pages)))


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_extracts_article_from_each_layout(layout):
    pages, expected = zip(*(make_page(layout, seed) for seed in range(1, 13)))
    assert extract_texts(*pages) == list(expected)


def test_long_unmarked_boilerplate_is_detected_only_by_page_alignment():
    pages = [
        f"<div class=a><p>{TERMS_TEXT}</div><div class=b><p>Story {i}.</div>"
        for i in range(2)
    ]
    assert extract_texts(pages[0]) == [" ".join(TERMS_TEXT.split())]
    assert extract_texts(*pages) == ["Story 0.", "Story 1."]


def test_tree_matching_keeps_slots_aligned_around_optional_nodes():
    shared_html = "<div><h2>Heading</h2><ul><li>Item</ul></div>"
    roots = [
        parse_page(page)
        for page in (
            shared_html,
            f"<div><p>Before</div>{shared_html}<div><h2>After</h2></div>",
            shared_html,
        )
    ]
    slots = induce_wrapper(roots)
    assert {
        node.text: slots[node].pages for node in roots[1].walk() if node.tag == TEXT
    } == {
        "Before": 1,
        "Heading": 3,
        "Item": 3,
        "After": 1,
    }


def test_duplicate_articles_and_partially_shared_lines_are_not_boilerplate():
    stories = ["A story that is told again."] * 6 + [
        f"Story number {i} is another." for i in range(4)
    ]
    endings = ["Shared line."] * 8 + ["One end.", "Other end."]
    pages = [
        f"<div class=ad>{i}</div><article><p>{story}<p>{endings[i]}</article>"
        for i, story in enumerate(stories)
    ]
    assert extract_texts(*pages) == [
        f"{story} {ending}" for story, ending in zip(stories, endings)
    ]
    assert extract_texts(*pages[:6]) == ["A story that is told again. Shared line."] * 6


def test_preserves_lines_shared_across_article_versions():
    lines = [" ".join(prose(seed, 20).split()) for seed in range(5)]
    versions = [[f"Version {i}: {lines[0]} {lines[1]}", *lines] for i in range(6)]
    pages = [
        f"<div>{prose(i, 70)}</div><article><p>{'<p>'.join(version)}</article>"
        for i, version in enumerate(versions)
    ]
    assert extract_texts(*pages) == list(map(" ".join, versions))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "plain &amp; simple&#33; &eacute;t&#xE9; &amp;lt;",
            "plain & simple! été &lt;",
        ),
        (
            "<p>un<i>bro</i>ken<br>next</b></div><p>last<!-- <p>no -->",
            "unbroken next last",
        ),
        ("<![if odd]><![what]><svg/><p>kept<svg><title>no</title></svg>", "kept"),
        ("<div class=menu><button><div>Open</div>no</div><p>kept", "kept"),
        ("<nav>Home</nav><article></article><footer>Bye</footer>", ""),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<article>" + "<h2>a</h2><p>b" * 3000, " ".join(["a b"] * 3000)),
        ("<div class=a>first</div><div class=b>other</div>", "first"),
    ],
    ids=[
        "references",
        "misnested",
        "declarations",
        "unclosed button",
        "no article",
        "deep",
        "wide",
        "tie",
    ],
)
def test_handles_malformed_and_pathological_markup(markup, text):
    assert extract_texts(markup) == [text] and extract_texts(markup, markup) == [
        text,
        text,
    ]


def test_induces_wrappers_per_host_and_handles_edge_case_rows(spark, as_if_large):
    rows = [
        (seed, f"https://BIG.example/{seed}", *make_page("unnamed", seed))
        for seed in range(1, 150)
    ]
    rows += [
        (seed, f"http://small.example:81/?{seed}", *make_page("tables", seed))
        for seed in range(200, 205)
    ]
    long_text = prose(3, 80_000)
    rows += [
        rows[-1],
        (None, None, *make_page("semantic", 5)),
        (300, "", None, ""),
        (301, "https://big.example/", "", ""),
    ]
    rows += [(302, "alone.example", f"<p>{long_text}", " ".join(long_text.split()))]
    extracted_df = extract_main_text(
        create_df_with_conflicting_columns(
            spark, PAGES_SCHEMA, [row[:3] for row in rows]
        )
    )
    assert_same_rows(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )
    assert (
        extract_main_text(
            create_df_with_conflicting_columns(spark, PAGES_SCHEMA, [])
        ).count()
        == 0
    )


def test_page_texts_query_returns_full_articles(spark, medium_data):
    expected = []
    for row in read_parquet_rows(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_data), expected)
