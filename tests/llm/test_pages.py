"""Tests for main-text extraction. All sites and their malformed markup are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import queries, style_tree
from tallyhouse.llm.documents import extract_host
from tallyhouse.llm.markup import parse
from tests.llm.support import PAGES, random_text, read_sample_rows
from tests.support import collect_multiset, create_df, collect_tuples

HTML_FRAGMENTS = "< > / = ' \" <a </a> <p> <td> </div> <div> <nav> <!-- &# x".split()


def extract_single_page_text(markup):
    return style_tree.extract_page_text(
        parse(markup), {}, style_tree.MIN_RELATIVE_IMPORTANCE
    )


def extract_page_texts(spark, pages, **options):
    pages_df = create_df(spark, [(n, *page) for n, page in enumerate(pages)], PAGES)
    return [
        row.text
        for row in sorted(style_tree.extract_main_text(pages_df, **options).collect())
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;x<p>d<br>e", "a bc &lt; é x\nd\ne"),
        (
            "<title>t</title><script>x='</p><p>no'</SCRIPT><!-- <p>no --><p title='>'>1 < 2",
            "1 < 2",
        ),
        ("<nav><p>menu</nav><article></article><footer>legal", ""),
        ("<b><div class=ad>buy</b> now</div><p>story", "story"),
        ("<ul><li class=ad>buy<li>story</ul>", "story"),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>long story</div></form>",
            "T\nlong story",
        ),
        (
            "<header><h1>Site</h1></header><main><header><h1>T</h1></header>text</main>",
            "T\ntext",
        ),
        (
            "<article><h1>T</h1><div id=comments><article>a far longer remark</article></div>",
            "T",
        ),
        (
            "<div><h1>T</h1><p>see <a>this</a> now<ul><li><a>next<li><a>more",
            "T\nsee this now",
        ),
        (
            "<p>one <span hidden>secret</span>sentence<script>never closed",
            "one sentence",
        ),
        (
            "<div class=a><h1>T</h1><p>the story</div><div class=b>a remark</div>",
            "T\nthe story",
        ),
        (
            "<main><h1>T</h1><p class=a>lead<div class=b>the story</div><ul>hi",
            "T\nlead\nthe story",
        ),
        (
            "<div class=a>intro<ul><li>a longer list</ul>end</div>",
            "intro\na longer list\nend",
        ),
        (
            "<section><h1>T</h1>first part</section><section>second",
            "T\nfirst part\nsecond",
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert extract_single_page_text(markup) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    text = extract_single_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<div>", "</p>", "<", "&#1", "1"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    extract_single_page_text("&#" + piece * 50_000)


@pytest.mark.parametrize("max_nodes", [0, 100], ids=["joined", "broadcast"])
def test_removes_unmarked_boilerplate_only_with_site_context(spark, max_nodes):
    def make_page(page_number):
        template = f"<div><p>{random_text('welcome', 40)}<p>Page {page_number}</div>"
        article = f"<h1>{random_text(-page_number, 3)}</h1><p>{random_text(page_number, 20)}{template}<p>The end."
        return f"<table><tr><td>{article}<div>{random_text('legal', 9)}</div></table>"

    pages = [(f"https://Site.example:{n}/", make_page(n)) for n in range(1, 6)]
    pages += [("//b.example", make_page(9)), (None, make_page(9))]
    *same_site_texts, other_site_text, null_url_text = extract_page_texts(
        spark, pages, max_broadcast_nodes=max_nodes
    )
    assert same_site_texts == [
        f"{random_text(-n, 3)}\n{random_text(n, 20)}\nThe end." for n in range(1, 6)
    ]
    assert (
        random_text("welcome", 40) in other_site_text
        and other_site_text == null_url_text
    )


def test_keeps_repeated_content_when_layout_varies(spark):
    def make_page(page_number):
        layout = "<p></p>" * page_number
        fixed, varied = (
            random_text(f"{name}{page_number % 5}", 6) for name in ("fixed", "varied")
        )
        return f"<main>{random_text(page_number, 30)}<div>{fixed}</div><div>{varied}{layout}</div></main>"

    texts = extract_page_texts(
        spark, [("https://a.example", make_page(n)) for n in range(40)]
    )
    assert texts[0] == f"{random_text(0, 30)}\n{random_text('varied0', 6)}"


def test_keeps_article_duplicated_across_site(spark):
    pages = [
        ("http://a.example", f"<!--{n}--><article><h1 class=t>T</h1>story")
        for n in range(3)
    ]
    assert extract_page_texts(spark, pages) == ["T\nstory"] * 3


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = Counter()
    for page_id, url, markup in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page_id, url, text, len(text)] += 1
    assert collect_multiset(queries.page_texts(spark, sample_dir)) == expected


def test_handles_edge_case_and_empty_tables(
    spark, as_if_large, odd_corpus, empty_corpus
):
    text_lengths = collect_multiset(
        queries.page_texts(spark, odd_corpus).select("page_id", "n_chars")
    )
    assert text_lengths == {
        (1, 5): 2,
        (2, 0): 1,
        (3, 0): 1,
        (None, 1): 1,
        (4, 999_999): 1,
    }
    assert queries.page_texts(spark, empty_corpus).isEmpty()


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTPS://me@A.example.:80/x@y": "a.example",
        "a.example?q=//b": "a.example",
        "http://[::1]:80": "[::1]",
        "/local": None,
        None: None,
    }
    urls_df = create_df(spark, [(url,) for url in expected_hosts], "url string")
    assert (
        dict(collect_tuples(urls_df.select("url", extract_host(col("url")))))
        == expected_hosts
    )
