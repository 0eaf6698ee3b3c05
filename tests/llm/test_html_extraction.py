"""Tests for HTML main content extraction. All pages and URLs are synthetic."""

import html
import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.dom import parse_html
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.wrappers import extract_main_blocks
from tests.llm.corpus import (
    collect_ordered_by_id,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset

SCHEMA = "page_id long, url string, html string"


def article(rng):
    return [
        " ".join(generate_prose(rng, rng.randrange(20, 80)).split())
        for _ in range(rng.randrange(2, 12))
    ]


def make_unmarked_page(rng, blocks, notice="Read our other stories too"):
    """Build a page without semantic markup, so its boilerplate is detectable only from the site's other pages."""
    teaser = f"<section>{generate_prose(rng, 5)}</section>" * rng.randrange(2)
    paragraphs = "".join(f"<p>{block}" for block in blocks)
    return (
        f"<div><div>Home News Sport</div>{teaser}<div>{paragraphs}<p>{notice}<div>Print this page</div></div>"
        f"<div>{generate_prose(rng, 6)}</div></div><div>{'Terms of use apply. ' * 400}</div>"
    )


def extract(*pages):
    return extract_main_blocks([parse_html(page) for page in pages])


def test_removes_boilerplate_in_every_cohort_of_large_host(spark):
    rng = random.Random(1)
    articles = [article(rng) for _ in range(300)]
    rows = [
        (page_id, f"https://Example.org:80/{page_id}", make_unmarked_page(rng, blocks))
        for page_id, blocks in enumerate(articles)
    ]
    actual_df = extract_main_text(
        with_conflicting_columns(table(spark, rows, SCHEMA)), cohort_pages=32
    )
    assert collect_ordered_by_id(actual_df, "text") == [
        "\n\n".join(blocks) for blocks in articles
    ]


@pytest.mark.parametrize("others", [40, 3000])
def test_removes_boilerplate_from_rare_layout_for_any_host_size(spark, others):
    rng = random.Random(4)
    articles = [article(rng) for _ in range(20)]
    pages = [make_unmarked_page(rng, blocks) for blocks in articles]
    articles += [articles[0]] * (others // 10) + [
        [f"Story {number}"] for number in range(others)
    ]
    pages += [pages[0]] * (others // 10) + [
        f"<article><p>Story {number}</article>" for number in range(others)
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    assert collect_ordered_by_id(
        extract_main_text(table(spark, rows, SCHEMA)), "text"
    ) == ["\n\n".join(blocks) for blocks in articles]


def test_detects_boilerplate_per_host(spark):
    rng = random.Random(2)
    expected_blocks = [*article(rng), "Read our other stories too"]
    rows = [(0, "//b.example/", make_unmarked_page(rng, expected_blocks, notice="Bye"))]
    rows += [
        (
            page_id,
            "http://user@b.example?q",
            make_unmarked_page(rng, article(rng), "Bye"),
        )
        for page_id in range(1, 8)
    ]
    rows += [
        (page_id, "http://a.example/", make_unmarked_page(rng, article(rng)))
        for page_id in range(8, 60)
    ]
    assert collect_ordered_by_id(extract_main_text(table(spark, rows, SCHEMA)), "text")[
        0
    ] == "\n\n".join(expected_blocks)


def test_duplicate_and_near_duplicate_articles_are_not_boilerplate():
    rng = random.Random(3)
    blocks = ["Headline", *article(rng)]
    body = "<h1>Headline</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    assert (
        extract(
            *[
                f"<div>{generate_prose(rng, 9)}</div><article>{body}</article>"
                for _ in range(9)
            ]
        )
        == [blocks] * 9
    )
    assert extract(*[f"<div>{body}</div>"] * 9) == [blocks] * 9
    days = [f"Day {day}" for day in range(9)]
    assert extract(*[f"<div>{body}<p>{day}</div>" for day in days]) == [
        [*blocks, day] for day in days
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("just text", ["just text"]),
        (
            "<p> a &amp; b&#33; &#x263A;\n\t<b>c</b>d<br>e <p>f<hr>g",
            ["a & b! ☺ cd e", "f", "g"],
        ),
        (
            "<title>t</title><script>x = '</p><p>no'</script><style>p{}</style><!-- no --><p>yes &lt;b&gt;",
            ["yes <b>"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            [*"abcdef"],
        ),
        ("<p><b>open<br><p>again<p>again</i></div>", ["open", "again", "again"]),
        (
            "<p>a<span hidden>no</span> b<button>no</button><div style='display: none'>no</div>",
            ["a b"],
        ),
        ("<![if broken]><![oops <p>x</p><p>1 < 2", ["x", "1 < 2"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\N{REPLACEMENT CHARACTER} A"]),
        ("<p>cut off in a tag" + '<a href="' * 50_000, ["cut off in a tag"]),
        ("<div>" * 5000 + "deep" + "<p>deeper", ["deep", "deeper"]),
        (
            "<header><h1>Site</h1></header><nav>Menu</nav><div id=cookieBar>Accept</div><form><main><article>"
            "<header><h1>Title</h1></header><p>Body<div class='ad top'>Buy</div><aside>Also</aside><p>More"
            "<form>Search</form><section class=comments><article>A long reader comment</article></section>"
            "</article></main></form><footer>Legal</footer>",
            ["Title", "Body", "More"],
        ),
        (
            "<div><a href=/a>A rather long link to elsewhere</a></div>"
            "<div><h1>Title</h1><div><p>The story itself, at length</div><div><a href=/b>Next</a></div></div>"
            "<div><div>A reader says this</div><div>Another one says that</div><div>And so does a third</div></div>",
            ["Title", "The story itself, at length"],
        ),
        (
            "<div><p class=lead>Short<p class=body>A much longer paragraph</div>",
            ["Short", "A much longer paragraph"],
        ),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else "",
)
def test_single_page_falls_back_to_markup_heuristics(page, blocks):
    assert extract(page) == [blocks]


def test_long_page_is_not_truncated():
    blocks = [f"block {number}" for number in range(30_000)]
    page = "".join(
        f"<div class={'ab'[number % 2]}>{block}</div>"
        for number, block in enumerate(blocks)
    )
    assert extract(page) == [blocks]


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (2, "x", None),
        (None, "", ""),
        (None, None, "<nav>b"),
    ]
    expected = [
        (1, None, "a"),
        (1, None, "a"),
        (2, "x", ""),
        (None, "", ""),
        (None, None, ""),
    ]
    assert to_multiset(extract_main_text(table(spark, rows, SCHEMA))) == to_multiset(
        expected
    )
    assert extract_main_text(table(spark, [], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_extracts_exact_article_text_from_sample_pages(spark, data_dir, scale):
    def build_expected_row(page):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page.page_id, page.url, text, len(text)

    dataset_dir = str(data_dir / scale)
    pages = queries.read_table(spark, dataset_dir, "pages").collect()
    assert to_multiset(queries.page_articles(spark, dataset_dir)) == to_multiset(
        map(build_expected_row, pages)
    )
