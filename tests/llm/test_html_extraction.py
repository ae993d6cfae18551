"""Tests for HTML main-text extraction. All pages are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardloom.llm import queries
from cardloom.llm.html_article import extract_article_text
from cardloom.llm.html_extraction import extract_main_text
from cardloom.llm.html_tree import Page
from tests.llm.corpus import random_text
from tests.support import to_sorted_tuples

BODY = "A paragraph that is long enough to be the bulk of its page. " * 3 + "End."
MENU = '<div><a href="/">Home</a> | <a href="/a">About</a></div>'


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("", []),
        ("a < b &amp; c&nbsp;&#233; &unknown; <p", ["a < b & c é &unknown;"]),
        (
            "<P>one <b>bo</b>ld\n\t word<p title='>'>two<br>three</div><ul><li>a<li>b</ul>",
            ["one bold word", "two", "three", "a", "b"],
        ),
        (
            '<title>T</title><script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes<script>open',
            ["yes"],
        ),
        (
            "<p>a<span hidden>b</span><i style='display: none'>c</i></p><svg/><noscript>d</noscript><p>e",
            ["a", "e"],
        ),
        (
            f"<header><h1>Site</h1></header><nav>Menu</nav><div class='cookie-notice'>Accept</div><main><article>"
            f"<header><h1>Title</h1><p>By someone</p></header><p>{BODY}</p><div class=adSlot>Buy</div><h2>More</h2>"
            f"<p>See <a href=/x>this</a>.</p><footer>Tags</footer></article><section id=comments><article><p>{BODY * 9}"
            f"</article></section><form>Name<input></form></main><aside>Side</aside><footer>Legal</footer>",
            ["Title", BODY, "More", "See this."],
        ),
        (
            f"<form><div class='with-sidebar'><h1>Title</h1><p>{BODY}</p><div id=sidebar>Side</div></div></form>",
            ["Title", BODY],
        ),
        (
            f"{MENU}<div><h1>Title</h1><div>{BODY}</div></div><div><div><p>{BODY}</div><div><p>{BODY}</div></div>",
            ["Title", BODY],
        ),
        (
            f"<body class=no-sidebar>{MENU}<div><p>{BODY}<p>Short.</div><div>Buy now</div>",
            [BODY, "Short."],
        ),
        (
            f"<table><tr><td>{MENU}</td><td><h1>Title</h1><p>{BODY}</td><td>Offers</td></tr></table>",
            ["Title", BODY],
        ),
        (
            f"<article><h1>Title</h1><h2 id=social-life>Social life</h2><p>{BODY}</article>",
            ["Title", "Social life", BODY],
        ),
        (
            f"{MENU}<article class='post category-social'><h2>Title</h2><p>{BODY}</article>",
            ["Title", BODY],
        ),
        (
            f"<form><header><h1>Site</h1></header>{MENU}<h2>Title</h2><p>{BODY}</p></form>",
            ["Title", BODY],
        ),
        (
            f"<div class=search-result><p>{BODY}</div><div id=comments><h2>Comments</h2><p>{BODY * 3}</div>",
            [BODY],
        ),
        *(
            (
                f"{MENU}<{tag}><h1>Title</h1><p>Use <span class=search-term>binary</span> trees. {BODY}</p>"
                f"<section id=side-effects>None.</section><pre>x <span class=comment># one</span></pre>"
                f"<ul><li><a href=/1>First source</a><li><a href=/2>Second source</a></ul><p>More.</p>"
                f"<section id=related-work>Little.</section><div class=share-buttons>Share</div></{tag}>{MENU}",
                [
                    "Title",
                    f"Use binary trees. {BODY}",
                    "None.",
                    "x # one",
                    "First source",
                    "Second source",
                    "More.",
                    "Little.",
                ],
            )
            for tag in ("article", "div")
        ),
        (
            f"<article><header><h2>Title</h2><time>May 1</time><p>By night it snows.</p></header><p>{BODY}</article>",
            ["Title", "By night it snows.", BODY],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_article_text_from_single_page(markup, blocks):
    assert extract_article_text(Page(markup)) == "\n".join(blocks)


def test_removes_host_boilerplate_but_keeps_duplicate_articles_and_shared_sentences(
    session,
):
    rng = random.Random(1)

    def make_page(*paragraphs: str, banner: str = "") -> str:
        return f"<article>{''.join(f'<p>{text}</p>' for text in paragraphs)}{banner}<p class=x>Follow us!</p></article>"

    articles = [
        [random_text(rng, 30), *["A common saying."] * (i < 5)] for i in range(10)
    ]
    articles += [articles[0]] * 40
    banners = [
        f"<div class=q{i}>Tonight only</div>" * (i in range(3, 7)) for i in range(50)
    ]
    urls = [
        f"{'https://' if i % 2 else 'http://reader@'}Site.example:{i}/{i}"
        for i in range(50)
    ]
    rows = [(i, urls[i], make_page(*articles[i], banner=banners[i])) for i in range(50)]
    rows += [
        (50, "https://other.example/", make_page("Alone.")),
        (None, None, make_page("No host.")),
        (51, urls[0], None),
        rows[1],
    ]

    pages_df = session.createDataFrame(rows, "page_id long, url string, html string")
    result_df = extract_main_text(
        pages_df.withColumns(
            {"text": F.lit(1), "template": F.lit("own"), "host": F.lit("own")}
        )
    )

    expected = [(i, "\n".join(articles[i])) for i in sorted([*range(50), 1])]
    assert to_sorted_tuples(result_df, "page_id", "text") == [
        (None, "No host.\nFollow us!"),
        *expected,
        (50, "Alone.\nFollow us!"),
        (51, ""),
    ]
    assert result_df.first().template == "own"
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_removes_unmarked_boilerplate_by_per_host_frequency(session, tmp_path):
    rng, pages = random.Random(2), []
    # One host's template block appears as regular content on a few pages of the next host.
    templates = [[random_text(rng, size) for size in (300, 5, 40)] for _ in range(3)]
    for host, (header, banner, footer) in enumerate(templates):
        for i in range(10):
            content = [
                random_text(rng, 30_000 if i == 9 else 60),
                random_text(rng, 4),
                *templates[host - 1][1:2] * (i < 3),
            ]
            pages.append(
                (host, [header, content[0], *[banner] * (i < 7), *content[1:], footer])
            )
    rows = [
        (
            page_id,
            f"https://{host}.example/",
            "".join(f"<div><p>{block}</p></div>" for block in blocks),
        )
        for page_id, (host, blocks) in enumerate(pages)
    ]
    session.createDataFrame(
        rows, "page_id long, url string, html string"
    ).write.parquet(f"{tmp_path}/pages.parquet")

    counts = Counter((host, block) for host, blocks in pages for block in blocks)
    texts = [
        "\n".join(block for block in blocks if counts[host, block] < 7)
        for host, blocks in pages
    ]
    result_df = queries.html_extraction(session, str(tmp_path))
    assert to_sorted_tuples(result_df) == [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts)
    ]
