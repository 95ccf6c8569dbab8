"""Test main-text extraction on synthetic pages and hosts."""

import html
import re
import time

import pytest

from edgetally.llm.corpus import read_corpus_table
from edgetally.llm.extraction import extract_main_text, extract_page_text
from edgetally.llm.html_tree import Page
from edgetally.llm.plans import page_main_texts
from tests.llm.corpora import add_noise
from tests.support import make_df, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def run_extraction(spark, pages):
    df = make_df(
        spark, PAGE_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    result = collect_rows(
        extract_main_text(add_noise(df, "page_id", "html")),
        "page_id",
        "text",
        "n_chars",
    )
    assert [(page_id, len(text)) for page_id, text, _ in result] == [
        (n, c) for n, _, c in result
    ]
    return [text for _, text, _ in result]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>a &amp; b&nbsp;&#233;\n c<p>un<b>split</b><br>word",
            "a & b é c unsplit word",
        ),
        (
            "<title>t</title><script>'</p><p>no'</script><style>p{}</style>yes<!-- <p>no -->",
            "yes",
        ),
        ('<p title="a > b">1 < 2 &lt;b&gt;</p></div></p>', "1 < 2 <b>"),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><footer>f</footer>",
            "a",
        ),
        (
            "<article><header><h1>t</h1></header>a<div class='x ad-slot'>buy</div></article>b",
            "t a",
        ),
        (
            "<article>a</article><section id=comments><article>nice</article></section>",
            "a",
        ),
        ("<div role=dialog>cookies</div><p hidden>h<p>a<form><p>mail</form>", "a"),
        ("<div class='shadow headline has-sidebar'>a</div>", "a"),
        ("<form><div class=sidebar>s</div><main>a</main></form>", "a"),
        ("<form><nav>n</nav><article>a</article></form>", "a"),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p>cut <a href='",
            "a b c d cut",
        ),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_extracts_text_from_single_page(source, expected):
    assert extract_page_text(Page(source), (), ()) == (expected, 0)


@pytest.mark.parametrize(
    "unit", ["<div>a", "<a b='", "<!--", "</p>", "<", '<a x="1" ', "<form>a"]
)
def test_pathological_markup_takes_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(Page(unit * 50_000), (), ())
    assert time.process_time() - start_time < 5


def test_learns_template_per_host_without_semantic_markup(spark, either_join):
    def make_page(body):
        return f"<body><div>Home | About</div><div><p>{body}</p><p>More.</p></div><div>Legal</div>"

    site = [
        (f"https://Site.example:8080/{n}", make_page(f"Story {n}.")) for n in range(2)
    ]
    site.append(("http://site.example/2?a=b", make_page("Story 2.")))
    duplicates = [
        (f"https://mirror.example/{n}", make_page("Copied.")) for n in range(5)
    ]
    singletons = [
        ("https://other.example/", make_page("Alone.")),
        (None, make_page("Alone.")),
    ]
    assert run_extraction(spark, site + duplicates + singletons) == [
        *(f"Story {n}." for n in range(3)),
        *["Home | About Copied. More. Legal"] * 5,
        *["Home | About Alone. More. Legal"] * 2,
    ]


def test_keeps_article_text_shared_by_only_some_pages(spark):
    quote = ["<p>A popular quote.</p>", ""]
    pages = [
        (
            f"//a.example/{n}",
            f"<article><p>Story {n}.</p>{quote[n % 2]}<p>Follow us!</p></article>",
        )
        for n in range(12)
    ]
    assert run_extraction(spark, pages)[:2] == ["Story 0. A popular quote.", "Story 1."]


def test_handles_edge_case_pages(spark):
    long_text = "😀 word " * 100_000
    pages = [
        ("//a.example", None),
        ("//a.example", ""),
        ("no url", "plain"),
        (None, f"<p>{long_text}"),
    ]
    assert run_extraction(spark, pages) == ["", "", "plain", long_text.strip()]
    assert run_extraction(spark, []) == []


def test_extracts_exact_article_text_from_corpus(spark, data_dir):
    def get_article(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_rows(read_corpus_table(spark, data_dir, "pages"), "page_id", "html")
    result = collect_rows(
        page_main_texts(spark, data_dir), "page_id", "text", "template_blocks"
    )
    assert [row[:2] for row in result] == [
        (page_id, get_article(source)) for page_id, source in pages
    ]
    assert sum(row[2] for row in result) > 0
