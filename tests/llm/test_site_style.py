"""Tests for main text extraction. All pages are synthetic."""

import html
import math
import re

import pytest

from tests.compare import to_sorted_tuples
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from voltspan.llm.documents import TABLE_SCHEMAS, load
from voltspan.llm.page_tree import PageTree
from voltspan.llm.site_style import ExtractionConfig, extract_main_text, style_tree

PAGES_SCHEMA = TABLE_SCHEMAS["pages"]


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<p>a <b>b</b>c\n &amp;&#233;&#x41; 1 < 2<p>d<br>e",
            ["a bc &éA 1 < 2", "d", "e"],
        ),
        (
            "<title>t</title><SCRIPT>x='</p><p>'</SCRIPT ><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<p title='a>b'>x<span hidden>y</span>z<svg/><button>b</button>!</div></p>",
            ["xz!"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<div style='display: none'><p>b</div>c<!-- never closed <p>d", ["a", "c"]),
        ("&#" + "9" * 5_000 + ";<p class='unclosed", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(6),
)
def test_parses_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in PageTree("host", source).blocks] == blocks


def test_importance_is_entropy_with_page_count_as_log_base(spark):
    style_rows = [(1, page, page % 2, None) for page in range(4)] + [(2, 0, 0, None)]
    block_rows = [(1, page, 7, 10) for page in range(4)] + [
        (1, 0, 8, 20),
        (1, 0, 8, 20),
    ]
    features_df = table(
        spark,
        style_rows + block_rows,
        "node bigint, page bigint, feature bigint, chars bigint",
    )
    assert to_sorted_tuples(style_tree(features_df, min_pages=3)) == [
        (1, 2, pytest.approx(math.log(2, 4)), 0.5, 15.0)
    ]


def test_learns_template_per_host_without_semantic_markup(spark, as_at_scale):
    def render_page(page_id: int, body: list[str]) -> str:
        paragraphs = "".join(f"<p>{text}" for text in body[1:])
        article_html = (
            f"<h1>{body[0]}</h1><div class=k3>{generate_text(1, 20)}</div><div class=k4>{paragraphs}</div>"
            if body
            else ""
        )
        links = "".join(
            f"<li><a href=/>{generate_text(page_id * 7 + link, 9)}</a>"
            for link in range(5)
        )
        boilerplate = f"<div><h1>Our site</h1></div><ul>{links}</ul><div class=k1>{generate_text(page_id % 4, 12)}</div>"
        return f"{boilerplate}<div id=k-{page_id}>{article_html}</div><div>{generate_text(2, 400)}</div>"

    articles = [
        [generate_text(100 + 3 * page_id + part, 5 + 30 * part) for part in range(3)]
        for page_id in range(30)
    ]
    articles += [articles[0]] * 30 + [[]]
    rows = [
        (
            page_id,
            f"http://{'WWW.' * (page_id % 2)}a.example:80/{page_id}",
            render_page(page_id, body),
        )
        for page_id, body in enumerate(articles)
    ]
    other_host_row = (
        99,
        "https://b.example/",
        f"<div>x</div><div>{generate_text(2, 400)}</div>",
    )
    actual = to_sorted_tuples(
        extract_main_text(table(spark, [*rows, other_host_row], PAGES_SCHEMA)),
        "page_id",
        "text",
    )
    assert actual == [
        *((page_id, "\n".join(body)) for page_id, body in enumerate(articles)),
        (99, generate_text(2, 400)),
    ]


def test_extracts_text_from_standalone_and_edge_case_pages(spark):
    article_html = "<header><h1>Title</h1></header><p>First part of it.</p><div class='ad-slot'>Buy</div><ul><li>Point</ul>"
    page_with_boilerplate = f"""<form><header>Site</header><nav>Menu</nav><div class="has-sidebar">
        <div id=cookie-notice>Agree?</div><article>{article_html}</article><aside>More</aside></div><p>Bye</p></form>"""
    page_with_comments = (
        "<main><h1>Title</h1><div class=body>Body text, long enough.</div>"
    )
    page_with_comments += f"<ol class=comments><li>{generate_text(1, 99)}</ol>"
    page_with_unmarked_body = f"<div><h1>Title</h1><p>{generate_text(1, 60)}</div><section><article>{generate_text(2, 40)}</article></section>"
    sources = [
        page_with_unmarked_body,
        page_with_boilerplate,
        page_with_comments,
        None,
        "",
        f"<p>{generate_text(1, 200_000)}",
        "<div>" * 5_000 + "deep",
    ]
    rows = [(page_id, None, source) for page_id, source in enumerate(sources)]
    pages_df = with_conflicting_columns(
        table(spark, [*rows, rows[0], (None, "u", "<p>x")], PAGES_SCHEMA), "text"
    )
    expected = [
        "Title\nFirst part of it.\nPoint",
        "Title\nBody text, long enough.",
        "",
        "",
        generate_text(1, 200_000),
        "deep",
    ]
    expected.insert(0, f"Title\n{generate_text(1, 60)}")
    assert to_sorted_tuples(extract_main_text(pages_df)) == [
        (page_id, None, text) for page_id, text in enumerate(expected)
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


@pytest.mark.parametrize("trust_markup", [True, False])
def test_extracts_article_text_from_sample_pages(spark, large_archive, trust_markup):
    def extract_article_text(source: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages_df = load(spark, large_archive, "pages")
    actual = to_sorted_tuples(
        extract_main_text(pages_df, ExtractionConfig(trust_markup=trust_markup)),
        "page_id",
        "text",
    )
    assert actual == [
        (page_id, extract_article_text(source))
        for page_id, source in to_sorted_tuples(pages_df, "page_id", "html")
    ]
