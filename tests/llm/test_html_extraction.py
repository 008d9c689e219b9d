"""Test that HTML extraction recovers the known articles that pages were built from."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.html_extraction import extract_main_text, extract_article_text
from shelfcast.llm.html_tokens import tokenize
from tests.llm.corpus import sort_rows, pages, generate_text, read_sample_rows

# No tag or class name here separates content from boilerplate, so the template must be inferred by comparing pages.
NON_SEMANTIC_HTML_TEMPLATE = """<html><head><title>{title}</title></head><body>
<div class="a"><div>Welcome to our made-up site</div><div>Visitor number {number}</div></div>
<div class="b"><div class="c" id="post-{number}"><h1>{title}</h1>{body}
<div class="d">Please tell your friends</div></div>
<div class="e"><p>Read next: {teaser}</p></div></div>
<div class="f">All rights reserved</div></body></html>"""


def make_site_pages(host, num_pages):
    """Yield (page row, expected article text) pairs for one host. All articles share one line."""
    for page_id in range(num_pages):
        lines = [
            " ".join(generate_text(10 * page_id + i, 40).split())
            for i in range(1 + page_id % 3)
        ]
        lines.append("A line that the authors like.")
        body = "".join(f"<p>{html.escape(line)}" for line in lines)
        page = NON_SEMANTIC_HTML_TEMPLATE.format(
            title=f"Story {page_id}",
            number=page_id,
            body=body,
            teaser=generate_text(page_id, 6),
        )
        yield (page_id, f"https://{host}/{page_id}", page), "\n".join(
            [f"Story {page_id}", *lines]
        )


def test_extracts_articles_from_sample_pages(spark, medium_data):
    expected = []
    for page_id, url, page in read_sample_rows(
        medium_data, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(queries.page_main_text(spark, medium_data)) == sort_rows(expected)


def test_infers_template_despite_edge_case_rows(spark, as_on_a_cluster):
    long_text = " ".join(generate_text(1, 110_000).split())
    cases = [
        *make_site_pages("one.example", 12),
        *make_site_pages("one.example", 2),
        *[
            (
                (50, "http://copies.example/", "<div><p>The only article</p></div>"),
                "The only article",
            )
        ]
        * 5,
        *[
            (
                (n, "http://same.example/", f"<!-- {n} --><h1>Same</h1><p>Text</p>"),
                "Same\nText",
            )
            for n in range(5)
        ],
        ((None, None, "<p>No address</p>"), "No address"),
        ((51, "http://one.example/null", None), ""),
        ((52, "http://one.example/empty", ""), ""),
        (
            (
                53,
                "http://one.example/other-layout",
                f"<section><p>{long_text}</section>",
            ),
            long_text,
        ),
    ]
    (_, _, first_page), first_article = cases[0]
    assert extract_article_text(tokenize(first_page), {}) != first_article
    extracted_df = extract_main_text(pages(spark, [page for page, _ in cases]))
    assert sort_rows(extracted_df) == sort_rows(
        (page_id, url, text) for (page_id, url, _), text in cases
    )


def test_extracts_full_article_split_across_sibling_containers(spark):
    intro = "<div class=intro><p>{1}</div>"
    body = "<div class=body><p>{2}<p><a href=/source>{3}</a></div>"
    rest = "<table><tr><td>{4}</table><ul><li>{5}</ul><div class=d>Tell your friends</div><div class=end><p>{6}</div>"
    counter = "<div class=a>Visitor {n}</div>"
    teaser = "<div class=e><p>Read next: story {n}</div>"
    links = "<div class=f><p><a href=/a>Before {n}</a><p><a href=/b>After {n}</a></div>"
    layouts = [
        f"{counter}<main><h1>{{0}}</h1>{intro}{body}{rest}</main>{teaser}",
        f"{counter}<h1>{{0}}</h1><main>{intro}<div class=inner>{body}{rest}</div></main>",
        f"{counter}<div class=post><h1>{{0}}</h1>{intro}{body}{rest}{links}</div>{teaser}",
        f"<div class=lead><p>{{0}}</div><h1>{{1}}</h1><div class=inner>{body}</div>{rest}{links}",
        f"{counter}<div class=post><h2>{{0}}</h2>{intro}{body}{rest}</div>",
    ]
    rows, expected = [], []
    for host_id, layout in enumerate(layouts):
        for n in range(6):
            lines = [
                " ".join(generate_text(10 * n + i, 300 if i == 2 else 5).split())
                for i in range(7)
            ]
            rows.append(
                (n, f"https://host{host_id}.example/{n}", layout.format(*lines, n=n))
            )
            expected.append((*rows[-1][:2], "\n".join(lines)))
    assert sort_rows(extract_main_text(pages(spark, rows))) == sort_rows(expected)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp; b&nbsp;&#233;&#x1F600; &lt;p&gt; &nothing</p>",
            "a & b é😀 <p> ¬hing",
        ),
        (
            "<P>in<b>line</B>\n\t<a href='>'>x</a><br>next<p>1 < 2",
            "inline x\nnext\n1 < 2",
        ),
        (
            "<script>'</p>'</script><style>p{}</style><!-- <p>no</p> --><p>yes<script>never closed",
            "yes",
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></div>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<header>x</header><nav>x</nav><p>a</p><aside>x</aside><form>x</form><footer>x",
            "a",
        ),
        (
            "<p>x<article><header><h1>A</h1>x</header>b<div class=ad-top>x</div><ol id=comments><li>x</article>",
            "A\nb",
        ),
        (
            '<form><div class="has-sidebar"><main><p>a<p hidden>x</main></div><p>x</form>',
            "a",
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">About</a></div><p>Text, <a href="/c">link</a>',
            "Text, link",
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep �"),
    ],
    ids=range(9),
)
def test_extracts_text_without_template(page, text):
    assert extract_article_text(tokenize(page), {}) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "/",
                "p",
                "main",
                "<td>",
                "</div>",
                "<!--",
                '="',
                "&#",
                "1",
                " ",
                "\0",
            ]
        )
    )
)
def test_malformed_html_yields_normalized_lines(fragments):
    text = extract_article_text(tokenize("".join(fragments)), {})
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
