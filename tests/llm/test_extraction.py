"""Tests for main text extraction. All sites and pages are synthetic."""

import html
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    prose,
    read_sample_rows,
)
from tests.support import row_counts
from tillbook.llm.extraction import Layout, extract_main_text, extract_article_text
from tillbook.llm.jobs import page_texts
from tillbook.llm.page_templates import (
    infer_templates,
    page_tokens,
    infer_template_parts,
    templates_by_layout,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SHARED_QUOTE = "A sentence that every other article quotes."


def article(page_id: int) -> list[str]:
    paragraphs = [
        prose(100 * page_id + n, 4 if page_id == 7 else 40)
        for n in range(1 + page_id % 3)
    ]
    return [f"Title {page_id}", *paragraphs, *[SHARED_QUOTE] * (page_id % 2 == 0)]


def make_non_semantic_page(page_id: int) -> str:
    """Build a page whose tags and class names don't identify the article, menu, ads, notices or comments."""
    title, *paragraphs = article(page_id)
    comments = (
        f"<div class=r><div class=u>u{n}</div><p>{prose(n + page_id, 50)}</div>"
        for n in range(page_id % 4)
    )
    return f"""<html><body><div class=a><ul><li>Home<li>World<li>Sport</ul></div><div class=b>{prose(page_id, 30)}</div>
        <div class=c><h2>{title}</h2>{"".join(f"<p>{text}</p>" for text in paragraphs)}
        {"<div class=d>Only this week: half price.</div>" * (page_id % 3 == 0)}<p>Thank you for reading.</p></div>
        <div class=e>{"".join(comments)}</div><div class=f>{prose(0, 200)}</div>"""


@pytest.fixture(scope="module")
def site(spark):
    urls = ("https://News.example/a", "http://news.example:80?b", "news.example/c#d")
    return documents(
        spark,
        [(n, urls[n % 3], make_non_semantic_page(n)) for n in range(1, 25)],
        PAGES_SCHEMA,
    )


def test_template_separates_article_from_boilerplate(site):
    assert row_counts(extract_main_text(site), "page_id", "text") == Counter(
        (n, "\n".join(article(n))) for n in range(1, 25)
    )
    assert extract_article_text(
        make_non_semantic_page(3), Layout.parse(None)
    ) != "\n".join(article(3))


def make_host_pages(spark, pages_per_layout: list[int]):
    """Return one host's pages and their expected texts. Each layout uses its own set of class names."""
    rows = [
        (
            n,
            "http://news.example/",
            make_non_semantic_page(n).replace("class=", f"class={'z' * layout}"),
        )
        for layout, page_count in enumerate(pages_per_layout)
        for n in range(1000 * layout + 1, 1000 * layout + 1 + page_count)
    ]
    return documents(spark, rows, PAGES_SCHEMA), Counter(
        (n, "\n".join(article(n))) for n, _, _ in rows
    )


@pytest.mark.parametrize("sizes", [[24, 600], [24] * 6])
def test_infers_template_regardless_of_layout_share_of_host(spark, sizes):
    pages, expected = make_host_pages(spark, sizes)
    assert row_counts(extract_main_text(pages), "page_id", "text") == expected


def test_template_classes_are_scoped_to_page_layout(spark):
    pages, expected = make_host_pages(spark, [24] * 6)
    tokens = page_tokens(pages)
    tag_counts = row_counts(tokens.filter("NOT is_text"), "layout", "token")
    templates = templates_by_layout(tokens, infer_template_parts(tokens)).collect()
    assert {
        (row.layout, tag)
        for row in templates
        for token_class in row.classes
        for tag in token_class.tags
    } == set(tag_counts)
    assert (
        row_counts(extract_main_text(pages, infer_templates(pages)), "page_id", "text")
        == expected
    )


def test_header_heading_is_headline_only_if_it_varies_across_pages(spark):
    rows = [
        (
            n,
            f"http://{host}/",
            f"<header><h1>{title}</h1></header><div><p>{prose(n, 9)}",
        )
        for n in range(6)
        for host, title in (
            ("titled.example", f"Title {n}"),
            ("named.example", "The Site"),
        )
    ]
    assert row_counts(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA)), "text"
    ) == Counter(
        (title + prose(n, 9),) for n in range(6) for title in (f"Title {n}\n", "")
    )


def test_splits_class_when_token_order_differs_on_any_page(spark):
    notices = ["<div class=x>One notice.</div>", "<div class=y>Another notice.</div>"]
    rows = [
        (
            n,
            f"http://h{reversed_page_id}.example/",
            f"<div><p>{prose(n, 30)}</p>"
            + "".join(notices[:: -1 if n == reversed_page_id else 1]),
        )
        for reversed_page_id in range(8)
        for n in range(8)
    ]
    pages = documents(spark, rows, PAGES_SCHEMA)
    assert [
        [len(token_class.texts) for token_class in row.classes]
        for row in infer_templates(pages).collect()
    ] == [[1, 1]] * 8
    assert row_counts(extract_main_text(pages), "text") == Counter(
        (prose(n, 30),) for n, _, _ in rows
    )


def test_template_classes_are_nested_under_root(site):
    (template,) = infer_templates(site).collect()
    (root,) = (
        token_class for token_class in template.classes if token_class.parent is None
    )
    assert (template.host, root.pages, len(root.texts)) == ("news.example", 24, 5)
    children = (
        token_class for token_class in template.classes if token_class.parent == root.id
    )
    child_stats = [
        (child.pages, child.repeats, len(child.tags), len(child.texts))
        for child in children
    ]
    offer = (8, False, 1, 1)
    comments = (18, True, 3, 0)
    menu_items = (24, True, 1, 0)
    paragraphs = (24, True, 1, 0)
    assert sorted(child_stats) == [offer, comments, menu_items, paragraphs]
    assert {token_class.parent for token_class in template.classes} == {None, root.id}


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "plain  text &lt;b&gt; &#233;&#x1F600; 1 < 2",
            "plain text <b> é\U0001f600 1 < 2",
        ),
        (
            "<article><h1>T</h1><p><b>o</b>ne\n <i>two<br><p>three<ul><li>x<li>y</ul>end",
            "T\none two\nthree\nx\ny\nend",
        ),
        (
            '<title>no</title><script>a="</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>no',
            "yes",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1><p>by X</header><p>body</article>",
            "T\nbody",
        ),
        (
            "<article><p>body <span class=ad>buy</span>on<aside>no</aside><article><p>a long remark</article>",
            "body on",
        ),
        (
            "<article><p>body</p><form><p>Sign up now</p></form><div hidden>no</div><div class='x comments'>no",
            "body",
        ),
        (
            "<form><div class=has-sidebar><main><h1>T</h1><p>the body</main><div id=sideBar2>no",
            "T\nthe body",
        ),
        (
            "<a href=/>Home</a><div><h1>T</h1><div class=c1>lead</div><div class=c2><p>the body",
            "T\nlead\nthe body",
        ),
        (
            "<table><tr><td>in brief<td><h1>T</h1>one<br>line<br> <br>another<td>buy</table>",
            "T\none line\nanother",
        ),
        (
            "<article><section><h2>A</h2><p>long one</section><section><h2>B</h2><p>b</section>",
            "A\nlong one\nB\nb",
        ),
        (
            "<article><h1><a href=/t>T</a></h1><p><a href=/s>only a link</a></article>",
            "T\nonly a link",
        ),
        (
            "<article class='post has-comments tag-cookies'><h2>T</h2><p>body</article>",
            "T\nbody",
        ),
        (
            "<div class=page-with-sidebar><div class=text><h2>T</h2><p>the body</div><div class=sidebar>no",
            "T\nthe body",
        ),
        (
            "<article><header><h2>T</h2><p>by X</header><p>body<h3 class=sub-header>A</h3><p>a",
            "T\nbody\nA\na",
        ),
        (
            "<article><p>body<aside><header><h2>no</h2></header></aside><video>Can't play this.</video>",
            "body",
        ),
        (
            "<nav>menu</nav><div class=ad>buy</div><article></article><footer>c</footer>",
            "",
        ),
    ],
)
def test_extracts_article_without_template(page, expected):
    assert extract_article_text(page, Layout.parse(None)) == expected


@pytest.mark.parametrize(
    "noise", ["<div>", "</div>", "<a b='", "<!--", "<svg ", "<b class=x"]
)
def test_parses_pathological_markup_in_linear_time(noise):
    assert (
        extract_article_text("<p>kept</p>" + noise * 50_000, Layout.parse(None))
        == "kept"
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    cases = [
        *[
            (
                (1, "http://copies.example/", "<p>the same page again"),
                "the same page again",
            )
        ]
        * 6,
        *[
            (
                (n, "http://ads.example/", f"<div class=ad>{n}</div><p>one article"),
                "one article",
            )
            for n in range(6)
        ],
        ((None, None, "<p>no address"), "no address"),
        ((2, "::", None), ""),
        ((2, "http://a.example", ""), ""),
        ((3, "http://a.example", f"<p>{long_text}"), long_text),
    ]
    pages = with_conflicting_columns(
        documents(spark, [page for page, _ in cases], PAGES_SCHEMA)
    )
    result_df = extract_main_text(pages.selectExpr("*", "1 AS text"))
    assert row_counts(result_df, "page_id", "url", "text", "host") == Counter(
        (*page[:2], text, "extra") for page, text in cases
    )
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).collect() == []


def expected_article_text(page: str) -> str:
    blocks = re.split("<p>", page[page.index("<article>") : page.index("</article>")])
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_extracts_sample_pages_with_and_without_semantic_markup(spark, sample_data):
    pages = read_sample_rows(sample_data / "sf0.01", "pages", "page_id", "url", "html")
    expected = Counter(
        (page_id, url, expected_article_text(page), len(expected_article_text(page)))
        for page_id, url, page in pages
    )
    assert row_counts(page_texts(spark, str(sample_data / "sf0.01"))) == expected

    def replace_semantic_markup(page: str) -> str:
        page = re.sub(
            "<(nav|article|footer)>",
            lambda match: f"<div class={match[1][0]}>",
            page.replace('"ad"', "x"),
        )
        return re.sub("</(nav|article|footer)>", "</div>", page)

    non_semantic_df = extract_main_text(
        documents(
            spark,
            [
                (page_id, url, replace_semantic_markup(page))
                for page_id, url, page in pages
            ],
            PAGES_SCHEMA,
        )
    )
    assert row_counts(non_semantic_df, "page_id", "url", "text") == Counter(
        row[:3] for row in expected
    )
