"""Tests for main text extraction from synthetic websites."""

import html
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countywise.llm import main_text, wrappers
from countywise.llm.html_tokens import PageParser
from countywise.llm.main_text import (
    Extractor,
    extract_main_text,
    infer_wrappers,
    page_texts,
)
from countywise.llm.wrappers import Term, generalise, prune, build_wrapper
from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_same_rows, read_rows

PAGE_SCHEMA = "page_id long, url string, html string"
read = PageParser().read


def infer_page_wrapper(pages) -> Term:
    wrapper, *others = [build_wrapper(read(page)) for page in pages]
    for other in others:
        generalise(wrapper, other)
    return wrapper


def extract_main_texts(*pages: str) -> list[str]:
    extractor = Extractor(infer_page_wrapper(pages))
    return [extractor.main_text(read(page)) for page in pages]


def unmarked_page(n: int) -> tuple[str, str]:
    """Return a page with no semantic tags or class names, and its expected article text."""
    blocks = [
        generate_text(n, 5),
        *[generate_text(10 * n + k, 30) for k in range(1 + n % 4)],
    ]
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    links = "".join(
        f"<li><a href=/{k}>{generate_text(n + k, 2)}</a>" for k in range(3 + n % 3)
    )
    replies = (
        f"<div class=g><h4>{generate_text(n, 1)}</h4><p>{generate_text(99 + n, 25)}</div>"
        * (n % 5)
    )
    return (
        f"<div class=a><ul>{links}</ul></div>{'<div class=n>We use crumbs.</div>' * (n % 2)}"
        f"<div class=b><div class=c><h1>{blocks[0]}</h1>{paragraphs}<p>Tell your friends!</p>"
        f"<ul>{links}</ul></div><div class=d>{generate_text(-n, 10)}</div>"
        f"<div class=f>{replies}</div></div><div class=e>{generate_text(777, 400)}</div>"
    ), " ".join(blocks)


def test_mismatches_become_slots_optionals_and_repeated_groups():
    pages = [
        "<h2>Menu</h2><h1>One</h1><dl><dt>a<dd>b</dl>",
        "<h2>Menu</h2><h3>New</h3><h1>Two</h1><dl><dt>c<dd>d<dt>e<dd>f</dl><p>x<p>y",
        "<h2>Menu</h2><h1>Six</h1><dl><dt>g<dd>h</dl><p>z",
    ]
    expected = (
        "<page><h2>#constant</h2>(<h3>#constant</h3>)?<h1>#slot</h1>"
        "<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl>(<p>#slot</p>)*</page>"
    )
    assert (
        infer_page_wrapper(pages).pattern()
        == infer_page_wrapper(pages[::-1]).pattern()
        == expected
    )
    merged = infer_page_wrapper(pages[:1])
    generalise(
        merged,
        Term.from_lists(
            json.loads(json.dumps(infer_page_wrapper(pages[1:]).to_lists()))
        ),
    )
    assert (merged.pattern(), merged.pages) == (expected, 3)


def test_extraction_without_semantic_markup_requires_multi_page_wrapper():
    pages, articles = zip(*map(unmarked_page, range(1, 13)))
    assert extract_main_texts(*pages) == list(articles)
    assert extract_main_texts(pages[0]) != [articles[0]]


def test_duplicate_pages_preserve_article_text():
    page = "<nav>Menu</nav><article><h1>Title</h1><p>Body text.</article>"
    assert extract_main_texts(*[page] * 20) == ["Title Body text."] * 20


def test_near_duplicate_pages_preserve_shared_paragraphs():
    articles = [
        ["Title", generate_text(0, 60), generate_text(n, 20)] for n in range(1, 20)
    ]
    pages = [
        "<article><h1>{}</h1><p>{}<p>{}</article>".format(*blocks)
        for blocks in articles
    ]
    assert extract_main_texts(*pages) == list(map(" ".join, articles))


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain \n text", "plain text"),
        ("<p>a<b>b</b><br>c&amp;lt; &#233;&nbsp;d<p>1 < 2", "ab c&lt; é d 1 < 2"),
        (
            "<title>t</title><script>'</p>'</script><!-- <p> --><style>p>b{}</style><p title='>'>x",
            "x",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1>by me</header><p>x</article>",
            "T x",
        ),
        (
            "<main><h1>T</h1><article><p>x</p></article></main><div>elsewhere</div>",
            "T x",
        ),
        (
            "<article><p>x<aside>s</aside><div class=ad>a</div><form>f</form><p hidden>h<p>y",
            "x y",
        ),
        (
            "<article>x</article><section id=comments><article>a long reply</article></section>",
            "x",
        ),
        (
            "<form><div class=sidebar-left><main><h1>T</h1><p>x</main></div></form>",
            "T x",
        ),
        (
            "<article><h1><a href=/>T</a></h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            "T a b c d",
        ),
        (
            "<div><h1>T</h1><p>a</p><section><h2>b</h2><p>cc</section><section><p>d</section>",
            "T a b cc d",
        ),
        ("<article><div class=part-header><h2>T</h2><div>by me</div></div><p>x", "T x"),
        ("<p>x<script>never closed", "x"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_main_texts(page) == [text]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<div> </div> <p> </p> <li> <h1> <td> <b> <!-- < a b".split()
            )
        ),
        min_size=1,
    )
)
def test_aligns_arbitrary_markup(pages):
    pages = ["".join(fragments) for fragments in pages]
    assert (
        len(extract_main_texts(*pages)) == len(pages)
        and infer_page_wrapper(pages).pattern()
    )


def test_wrapper_size_is_bounded_without_losing_text():
    pages = [
        f"<article><h1>T{n}</h1><p class=c{n}>text {n}</article>" for n in range(600)
    ]
    wrapper = infer_page_wrapper(pages)
    assert prune(wrapper) <= wrappers.MAX_TERMS >= len(list(wrapper.walk()))
    extractor = Extractor(wrapper)
    assert [extractor.main_text(read(page)) for page in pages] == [
        f"T{n} text {n}" for n in range(600)
    ]


def test_infers_host_wrappers_across_tasks_and_handles_edge_case_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(main_text, "_TERMS_IN_MEMORY", 1)
    rows = [
        (n, f"https://user@SITE.example:8/{n}", *unmarked_page(n)) for n in range(1, 13)
    ]
    rows += [
        rows[0],
        (20, None, None, ""),
        (21, "", "", ""),
        (None, "/a", "<p>𝒳 y", "𝒳 y"),
    ]
    rows += [
        (
            22,
            "long.example/a",
            f"<p>{generate_text(1, 20)}" * 5000,
            " ".join([generate_text(1, 20)] * 5000),
        )
    ]
    pages = create_documents_df(spark, [row[:3] for row in rows], PAGE_SCHEMA)
    host_wrappers = infer_wrappers(pages)
    assert_same_rows(
        host_wrappers.select("host", "n_pages"),
        [("site.example", 13), ("", 3), ("long.example", 1)],
    )
    assert_same_rows(
        extract_main_text(pages, host_wrappers.filter("host != 'long.example'")),
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )


def test_no_pages(spark):
    pages = create_documents_df(spark, [], PAGE_SCHEMA)
    assert extract_main_text(pages, infer_wrappers(pages)).count() == 0


def test_sample_page_text_matches_article_element(spark, corpus_dir):
    expected = []
    for page in read_rows(corpus_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, corpus_dir), expected)
