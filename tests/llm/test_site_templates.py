"""Test main-text extraction on synthetic sites."""

import pytest

from reviewtone.llm.html_tree import Page
from reviewtone.llm.site_templates import extract_main_text, extract_page_text
from tests.llm.corpora import generate_words, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def words(seed, n_words: int = 12) -> str:
    return " ".join(generate_words(seed, n_words))


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_removes_subtrees_repeated_within_host_without_markup_hints(
    spark, max_broadcast_bytes
):
    boilerplate = f"<div><p>{words('about us')}</p><p>{words('address')}</p></div>"
    quote = words("quote")
    sites = {
        "https://Plain.example/{}": [
            (f"{boilerplate}<div><p>{words(n)}</div>", [words(n)]) for n in range(5)
        ],
        "http://other.example:80/{}": [
            (f"{boilerplate}<p>x", [words("about us"), words("address"), "x"])
        ],
        "//inside.example/{}": [
            (f"<article><p>{words(n)}{boilerplate}</article>", [words(n)])
            for n in range(6)
        ],
        "//quoting.example/{}": [
            (f"<article><p>{n}<p>{quote}</article>", [str(n), quote]) for n in range(3)
        ],
        "//copies.example/{}": [
            (f"<p class=ad>{n}</p><article>{quote}</article>", [quote])
            for n in range(30)
        ],
        "//rotating.example/{}": [
            (
                f"<div class=a><p>{words(f'ad {n % 5}')}</div><div class=b><p>{n}<p>{line}",
                [str(n), line],
            )
            for n, line in enumerate(
                [quote] * 5 + [words(f"own {n}") for n in range(15)]
            )
        ],
    }
    cases = [
        (url.format(n), *page)
        for url, pages in sites.items()
        for n, page in enumerate(pages)
    ]
    cases += [
        (None, "<p>no url", ["no url"]),
        ("//plain.example", None, []),
        ("nonsense", "", []),
    ]
    cases += [("//long.example", "<p>long text" * 100_000, ["long text"] * 100_000)]
    rows = [*enumerate(cases), (None, cases[0]), (0, cases[0])]
    pages_df = table(
        spark, [(page_id, url, html) for page_id, (url, html, _) in rows], PAGES_SCHEMA
    )
    actual = extract_main_text(
        pages_df, max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    expected = [
        (page_id, url, "\n\n".join(blocks), len("\n\n".join(blocks)))
        for page_id, (url, _, blocks) in rows
    ]
    assert sorted((row[:4] for row in actual), key=repr) == sorted(expected, key=repr)
    assert {row.template_blocks for row in actual if "Plain" in (row.url or "")} == {2}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<title>t</title><script>var a='</p><p>x'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<P>a &amp;lt;\n\t b&nbsp;c&#233;<br>d<p><b>un<i>closed<p>1 < 2",
            ["a &lt; b cé d", "unclosed", "1 < 2"],
        ),
        ("<p title='a>b'>x</p><p>cut <a href='", ["x", "cut"]),
        (f"<p>&#{'9' * 5000};", ["\ufffd"]),
        (
            "<ul><li>one<li class=ad>buy<li>two</ul><table><tr><td>a<td>b<tr><td>c",
            ["one", "two", "a", "b", "c"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body</article>",
            ["Title", "Body"],
        ),
        (
            "<h1>Title</h1><article>Body of it</article><p>elsewhere",
            ["Title", "Body of it"],
        ),
        (
            "<main>a<form>f</form><aside>s</aside><div id=commentList><article>c</article></div>b</main>",
            ["a", "b"],
        ),
        (
            "<p>a<span class=ad>buy</span><button>ok</button><svg/> b<p hidden>x<p style='display: none'>y",
            ["a b"],
        ),
        (
            "<form class=has-sidebar><h1>Title</h1><p>Body</p><nav>n</nav></form>",
            ["Title", "Body"],
        ),
        (
            "<div><a>Home</a> | <a>News</a></div><div><h1>T</h1><p>A long body</p></div><p>Aside",
            ["T", "A long body"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
        ("<article><h1>t</h1>b</article>" * 5_000, ["t", "b"] * 5_000),
    ],
    ids=lambda value: str(value)[:24],
)
def test_parses_html_like_a_browser(html, blocks):
    assert extract_page_text(Page(html), {}) == ("\n\n".join(blocks), 0)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<article class='post tag-social'><h1>T</h1>Body</article><div id=comments>A long thread",
            ["T", "Body"],
        ),
        (
            "<div class='page has-sidebar'><p>Body</p><div class='sidebar no-print'>Links</div></div>",
            ["Body"],
        ),
        (
            "<article><h1>T</h1><h2 id=related-work>Related work</h2><h2 class=promo>Buy</h2>",
            ["T", "Related work"],
        ),
        (
            "<pre>x = 1 <span class='token comment'># one</span></pre><span class=comment>Hi</span>",
            ["x = 1 # one"],
        ),
    ],
    ids=["topic", "layout", "anchor", "code"],
)
def test_preserves_article_text_with_boilerplate_keywords_in_class_or_id(html, blocks):
    assert extract_page_text(Page(html), {}) == ("\n\n".join(blocks), 0)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).isEmpty()
