"""Tests for main text extraction, using synthetic sites, a reference LCS and the sample pages."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_preserves_columns, documents, generate_text
from tests.samples import create_df, read_table
from tieout.llm.html_lines import page_lines
from tieout.llm.main_text import find_lcs_indices, extract_main_text
from tieout.llm.queries import page_texts

SCHEMA = "url string, html string, expected string"


def blocks(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


def assert_extracts(spark, rows: list[tuple]) -> None:
    pages = documents(spark, rows, SCHEMA)
    result = extract_main_text(pages)
    assert_preserves_columns(result, pages, "text")
    assert_same_rows(
        result.select("url", "text"), [(url, expected) for url, _, expected in rows]
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=40), st.lists(st.integers(0, 6), max_size=40)
)
def test_lcs_indices_form_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(prev_row[j + 1], row[j])
            )
    indices = find_lcs_indices(left, right)
    right_iter = iter(right)
    assert len(indices) == row[-1] and indices == sorted(set(indices))
    assert all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;\n b&#33; <b>c</b>d<br>e<p>1 < 2 &lt;p&gt;",
            ["a & b! cd e", "1 < 2 <p>"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header>a<footer>by</footer></article>b",
            ["T", "a"],
        ),
        (
            "<nav>n</nav><aside>s</aside><form>f</form><p>a <button>go</button>b</p><footer>c</footer>",
            ["a b"],
        ),
        (
            '<p class="top-ad">x<p class="shadow">a<div id=cookieNotice>y</div><div hidden>z</div>',
            ["a"],
        ),
        (
            '<main><h1>T</h1>a<section class="comments"><article>long remark</article></section></main>b',
            ["T", "a"],
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>text<div class="sidebar">s</div></div></form>',
            ["T", "text"],
        ),
        (
            '<ul><li><a href="/">Home</a> | <a href="/a">About</a><li>an <a href="/b">item</a></ul>',
            ["an item"],
        ),
        (
            "<h1>Title</h1><p>the whole story</p><article>teaser</article>",
            ["Title", "the whole story", "teaser"],
        ),
        (
            "<h1>T</h1><p>a<div><div><h3>12 Comments</h3></div><div><h4>Kim</h4>x</div></div><p>b",
            ["T", "a", "b"],
        ),
        (
            "<h1>T</h1><p>a<h2>Related posts</h2><p>x<h2>Kommentare (2)</h2><p>y",
            ["T", "a"],
        ),
        (
            "<h1>C</h1><h2>Comments</h2><p>a<h2>Loops</h2><p>b",
            ["C", "Comments", "a", "Loops", "b"],
        ),
        (
            "<h1>T</h1><div><p>Advertisement<p>x</div><p>a<div>Sponsored</div><p>b",
            ["T", "a", "b"],
        ),
        (
            "<h1>Comments</h1><div><p>Advertisement<p>" + "a" * 300,
            ["Comments", "a" * 300],
        ),
        ("<table><tr><th class=menu>x<th>a</table>", ["a"]),
        ("<nav>only</nav><footer>furniture</footer>", []),
        ("</div></p>stray<div><div>open<!-- never closed", ["stray", "open"]),
        ("&#" + "9" * 5000 + "; &#xD800;", ["\ufffd \ufffd"]),
    ],
)
def test_markup_rules_exclude_boilerplate(page, expected):
    assert [line.text for line in page_lines(page) if line.eligible] == expected


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "</x>",
        "<p>x",
        "<b class=ad>",
        "&#",
        "<div>Comments",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    page_lines(piece * 100_000)
    assert time.process_time() - start < 5


def test_removes_template_without_markup_hints_using_nearest_page(spark):
    rng, rows = random.Random(0), []
    for host in ("a.example", "B.example"):
        for section in ("news", "shop"):
            top, middle, bottom = (generate_text(rng, 6) for _ in range(3))
            for page_number in range(6):
                content = [generate_text(rng, 12), generate_text(rng, 12)]
                page = blocks(top, content[0], middle, content[1], bottom)
                rows.append(
                    (
                        f"https://{host}/{section}/{page_number}",
                        page,
                        "\n".join(content),
                    )
                )
    rows.append(("https://other.example/news/1", blocks(top, "alone"), f"{top}\nalone"))
    assert_extracts(spark, rows)


def test_removes_variable_text_in_template_blocks_outside_article(spark):
    rng, rows = random.Random(2), []
    for page_number in range(4):
        title, first, second, offer, comment, note = (
            generate_text(rng, num_words) for num_words in (4, 60, 60, 6, 9, 5)
        )
        article = f"<h1>{title}</h1>" + blocks(first, "Print this page", second)
        page = blocks(
            blocks("Deal of the day", offer),
            blocks(article, blocks("Our readers say", comment)),
            note,
        )
        rows.append(
            (
                f"https://a.example/{page_number}",
                page,
                "\n".join([title, first, second, note]),
            )
        )
        recipe = blocks(f"<h1>{title}</h1>{first}", blocks("Ingredients", second))
        rows.append(
            (
                f"https://b.example/{page_number}",
                recipe,
                "\n".join([title, first, second]),
            )
        )
    assert_extracts(spark, rows)


def test_preserves_duplicate_pages_and_quoted_passages(spark, as_if_large):
    long_text = generate_text(random.Random(1), 80)
    article_template = (
        "<article><h1>{}</h1><p>Quoted licence</p><div>Tell a friend</div></article>"
    )
    assert_extracts(
        spark,
        [
            (
                "http://a.example/x/1",
                blocks("Menu", long_text, "end"),
                f"{long_text}\nend",
            ),
            (
                "http://a.example/x/1?print",
                blocks("Menu", long_text, "printed"),
                f"{long_text}\nprinted",
            ),
            ("http://a.example/w", blocks("Menu", "before"), "before"),
            ("http://a.example/y", blocks("Menu", "after"), "after"),
            ("http://b.example/1", blocks("same", "page"), "same\npage"),
            ("http://b.example/2", blocks("same", "page"), "same\npage"),
            (
                "http://c.example/1",
                article_template.format("One"),
                "One\nQuoted licence",
            ),
            (
                "http://c.example/2",
                article_template.format("Two"),
                "Two\nQuoted licence",
            ),
        ],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    lines = [f"line {i}" for i in range(30_000)]
    duplicate_row = ("http://a.example/1#top", blocks("Menu", "one"), "one")
    assert_extracts(
        spark,
        [
            *(
                duplicate_row,
                duplicate_row,
                ("HTTPS://A.EXAMPLE/1", blocks("Menu", "later"), "later"),
            ),
            *(
                ("http://a.example/1b", None, ""),
                ("http://a.example/1c", "", ""),
                (None, None, ""),
            ),
            ("http://a.example/2", blocks("Menu", "twö 😀"), "twö 😀"),
            *(
                (None, blocks("Menu", "x"), "Menu\nx"),
                ("no host", blocks("Menu", "y"), "Menu\ny"),
            ),
            (
                "http://long.example/1",
                blocks(*lines, "first"),
                "\n".join([*lines[:10_000], "first"]),
            ),
            (
                "http://long.example/2",
                blocks(*lines[10_000:], *lines[:10_000]),
                "\n".join(lines[:10_000]),
            ),
        ],
    )
    assert extract_main_text(create_df(spark, [], SCHEMA)).collect() == []


def test_query_returns_article_text_for_every_page(spark, exports):
    expected = []
    for page in read_table(exports, "pages"):
        parts = re.split(
            "<p>|<h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, exports), expected)
