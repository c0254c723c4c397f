"""Tests for text block extraction from malformed HTML and site style tree pruning."""

import math
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.html_blocks import Role, extract_blocks
from cardsieve.llm.queries import main_texts
from cardsieve.llm.style_tree import StyleTreeExtractor
from tests.builders import make_df
from tests.llm.corpus import (
    LONG_TEXT,
    generate_text,
    collect_sorted_rows,
    read_sample_table,
    with_clashing_columns,
)

BLOCKS = [
    ("", []),
    ("\ufeffno  markup\n", ["no markup"]),
    ("<p>a &amp; b&nbsp;&lt;p&gt; &#233;&#xE9;</p>", ["a & b <p> éé"]),
    ("<P>un<B>clo<i>sed<br>line<p>next</div></b>one", ["unclosed line", "next", "one"]),
    ("one<br> <br/>two<hr>three", ["one", "two", "three"]),
    ('<script>a = "</p>"</SCRIPT ><style>p{}</style><title>t</title>seen', ["seen"]),
    ("<!DOCTYPE html><?xml?>a<!-- <p>b --> c<!-- never closed", ["a c"]),
    ("<a title='1 > 0' href=\"x\">2 < 3</a> <img alt=it's>", ["2 < 3"]),
    ("<svg/>a<svg><text>b</text></svg><select-box>c</select-box>", ["ac"]),
    (
        "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
        [*"abcdef"],
    ),
    ("<div>" * 5_000 + "deep" + "</div>" * 5_000 + "after", ["deep", "after"]),
    ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
    ("kept" + "<a " * 100_000, ["kept"]),
]


def make_sentence(seed: int) -> str:
    """Generate a synthetic sentence whose words differ by letters rather than digits."""
    return (
        generate_text(seed, 12).translate(str.maketrans("0123456789", "abcdefghij"))
        + "."
    )


def article(seed: int) -> list[str]:
    return [make_sentence(100 * seed + n) for n in range(3 + seed % 4)]


def make_plain_page(blocks: list[str], page_number: int) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    title, *paragraphs = blocks
    return (
        f"<div>Welcome to our little site, visitor {page_number}.</div>"
        f"<div><div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</p><div>Tell a friend.</div></div>"
        f"<div><a href='/next'>{make_sentence(-page_number - 1)}</a></div></div>"
        "<div>All rights reserved. Printed on recycled electrons.</div>"
    )


def extract_text_blocks(
    spark, pages: list[tuple], extractor=StyleTreeExtractor()
) -> list[list[str]]:
    rows = (
        {"page_id": n, "url": url, "html": html} for n, (url, html) in enumerate(pages)
    )
    pages_df = with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    extracted_rows = collect_sorted_rows(extractor.extract(pages_df), "page_id")
    assert all(
        row["layout"] == "layout" and "html" not in row for row in extracted_rows
    )
    return [row["text"].split("\n\n") for row in extracted_rows]


@pytest.mark.parametrize("html, texts", BLOCKS, ids=range(len(BLOCKS)))
def test_extracts_text_blocks(html, texts):
    assert [block.text for block in extract_blocks(html)] == texts


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&#;!- \n", "p", "div", "td", "a", "script", "x"])
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_blocks(parts):
    for block in extract_blocks("".join(parts)):
        assert block.text == " ".join(block.text.split()) != ""


@pytest.mark.parametrize(
    "html, role",
    [
        ('<div class="cookieNotice">x', Role.FURNITURE),
        ('<div class="shadow has-sidebar tag-social">x', Role.UNMARKED),
        ("<div hidden>x", Role.FURNITURE),
        ("<header><h1>x", Role.FURNITURE),
        ("<article><header><h1>x", Role.ARTICLE),
        ('<section id="comments"><article>x', Role.FURNITURE),
        ("<form><main>x", Role.MAIN),
        ("<form><div><article><p>x", Role.ARTICLE),
        ("<form><article><form><p>x", Role.FURNITURE),
        ("<form><aside><article>x", Role.FURNITURE),
        ('<form id="comments"><article>x', Role.FURNITURE),
    ],
)
def test_assigns_element_roles(html, role):
    assert extract_blocks(html)[0].element.role == role


def test_entropy_alone_detects_each_site_template(spark, no_broadcasts):
    urls = ["https://big.example/"] * 30 + [
        "https://Small.example/a",
        "http://small.example?b",
    ]
    articles = [article(n if n % 3 else 0) for n in range(len(urls))]
    pages = [(url, make_plain_page(articles[n], n)) for n, url in enumerate(urls)]
    pages.append(("https://lonely.example/", make_plain_page(article(1), 0)))
    *actual, single_page_blocks = extract_text_blocks(
        spark, pages, StyleTreeExtractor(trust_markup=False)
    )
    assert actual == articles
    assert "Tell a friend." in single_page_blocks and set(article(1)) < set(
        single_page_blocks
    )


def test_prunes_entire_branch_that_is_mostly_boilerplate(spark):
    def make_page(page_number: int) -> str:
        boilerplate = "".join(
            f"<div class={letter}>Always {letter}.</div>" for letter in "bcdefghijk"
        )
        branch = f"<div>{boilerplate}<div>{make_sentence(-page_number - 1)}</div></div>"
        return f"{branch}<div><p>{'<p>'.join(article(page_number))}</div>"

    pages = [("https://site.example/", make_page(n)) for n in range(6)]
    assert extract_text_blocks(spark, pages) == [article(n) for n in range(6)]


def test_branch_importance_matches_recursive_definition(spark):
    schema = (
        "node long, lineage array<long>, pages long, own double, passes_on double, "
        "chars double, link_share double"
    )
    tree = [
        (1, [1], 4, 0.1, 0.5),
        (2, [2, 1], 4, 0.0, 0.9),
        (3, [3, 2, 1], 4, 0.8, None),
    ]
    rows = [(*node, None, None) for node in [*tree, (4, [4, 1], 1, 0.6, None)]]
    actual = collect_sorted_rows(
        StyleTreeExtractor._with_branches(spark.createDataFrame(rows, schema)), "node"
    )
    expected = [0.1 + 0.5 * (0.9 * 0.8 + 0.6 / 4), 0.9 * 0.8, 0.8, 0.6]
    assert all(map(math.isclose, (row["importance"] for row in actual), expected))


def test_handles_edge_case_pages(spark, many_small_batches):
    semantic_html = (
        "<nav>Menu</nav><div class=ad>Buy</div><div>Stray</div><main><article><h1>Title</h1>"
        "<p>Body<form>Sign up</form></article><div id=comments>First!</div></main><aside>More"
    )
    duplicate_html = "<h1>Twice</h1><p>The very same.</p><ul><li>Again</ul>"
    expected_by_page = {
        (None, None): [""],
        ("https://empty.example/", "<nav>Only a menu</nav>"): [""],
        (None, semantic_html): ["Title", "Body"],
        ("https://wrapped.example/", f"<form>{semantic_html.replace('main', 'div')}"): [
            "Title",
            "Body",
        ],
        ("no host", f"<p>{LONG_TEXT}"): [LONG_TEXT],
        ("https://copies.example/", duplicate_html): [
            "Twice",
            "The very same.",
            "Again",
        ],
    }
    assert (
        extract_text_blocks(spark, [*expected_by_page] * 3)
        == [*expected_by_page.values()] * 3
    )


def test_markup_and_entropy_identify_article_at_any_nesting_depth(spark):
    semantic_html = (
        "<nav>Menu</nav><div class=ad>Buy</div><article><h1>Title</h1><p>Body<p>More</article>"
        "<div id=comments><p>First!</div><footer>Imprint</footer>"
    )
    pages, expected = [], []
    for depth in (63, 70, 5_000):
        unclosed_tags, url = "<div>" * depth, f"https://depth{depth}.example/"
        pages += [(None, unclosed_tags + semantic_html)]
        pages += [
            (url, unclosed_tags + make_plain_page(article(n), n)) for n in range(6)
        ]
        expected += [["Title", "Body", "More"], *map(article, range(6))]
    assert extract_text_blocks(spark, pages) == expected


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    pages = {row["page_id"]: row for row in read_sample_table(sample_dir, "pages")}
    rows = collect_sorted_rows(main_texts(spark, sample_dir), "page_id")
    assert len(rows) == len(pages)
    for row in rows:
        article_html = re.search(
            "(?s)<article>(.*)</article>", pages[row["page_id"]]["html"]
        )[1]
        parts = (re.sub("<.*?>", " ", part) for part in article_html.split("<p>"))
        blocks = (" ".join(unescape(part).split()) for part in parts)
        assert row["text"] == "\n\n".join(filter(None, blocks))
        assert row["n_chars"] == len(row["text"])
