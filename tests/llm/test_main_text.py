"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchledger.llm.kernels.page_layout import PageLayout
from matchledger.llm.main_text import extract_main_text, vote_on_paths
from matchledger.llm.queries import main_text
from tests.llm.support import (
    broadcast_limit,
    documents,
    generate_text,
    read_sample_rows,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id long, url string, html string"
NOISE = generate_text(1, 120)
MENU = "".join(f'<a href="/{name}">{name}</a> ' for name in ("Home", "News", "About"))
BODY = "<p>First <b>bo</b>ld &amp; <a href=x>linked</a>.</p><h2>Part</h2><p>Second\n  one.<br>More"
ARTICLE = "Title\n\nFirst bold & linked.\n\nPart\n\nSecond one. More"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><p>{NOISE}</header><nav>{MENU}</nav><main><article><h1>Title"
    f"</h1>{BODY}<aside>{NOISE}</aside><footer>Tags</footer></article><section id=comments>"
    f"<article><p>{NOISE}</article></section></main><footer>{NOISE}</footer>",
    "classes": f"<div class='page has-sidebar'><div class=cookieNotice>{NOISE}</div>"
    "<div class=post>"
    f"<h1>Title</h1><div class=entry-content>{BODY}<div class='ad ad-3'>Buy</div></div></div>"
    f"<div class=sidebar><p>{NOISE}</div><div class=comments><div><p>{NOISE}</div></div></div>",
    "bare": f"<div>{MENU}</div><div><h1>Title</h1>{BODY}</div><div>All rights reserved</div>",
    "opaque": f"<div class=w><h1>Title</h1><div class=x>{BODY}</div><div class=y>"
    + "<div class=z><p>A remark by some reader, and not a short one.</div>" * 3,
    "sited": f"<div class=w><h1>Site</h1><ul><li>{MENU}</ul><div class=x><p>Title{BODY}",
    "divided": "<div><h1>Title</h1><div>First bold &amp; linked.</div><div>Part</div>"
    "<div>Second one. More</div></div><div>Imprint</div>",
    "widgets": "<div class=header><h1>Site</h1></div><div class='widget blog'><div class=post>"
    f"<h3>Title</h3>{BODY}</div><div class=comments>{NOISE}</div></div>",
    "unclosed": f"<nav>{MENU}<article><header><h2>Title</h2></header>{BODY}</article><footer>x",
    "sections": "<main><h1>Title</h1><section><p>First bold &amp; linked.<h2>Part</h2></section>"
    "<p>Second one. More</main>",
    "discussed": f"<article><h1>Title</h1>{BODY}</article><section><h2>3 Comments</h2>"
    f"<article><p>{NOISE}</article></section>",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<tr><td>Imprint</table>",
    "flat": f"<title>Tab</title><div class=menu>x</div><h1>Title</h1>{BODY}<form>{NOISE}</form>",
    "wrapped": f"<form><main><article><header><h1>Title</h1><p>By someone</header>{BODY}</article>"
    "<article><h3>Next</h3><p>Teaser</article></main><button>Send</button></form>",
    "unseen": "<article><h1>Title</h1><script>if (a<b) '</p>'</script><!-- <p>x -->"
    f"<p hidden>{NOISE}"
    f"<div style='display: none'>x</div><svg><title>i</title><text>t</text></svg>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    assert PageLayout(LAYOUTS[layout]).main_text() == ARTICLE


def test_preserves_article_lists_tables_and_short_sections():
    page = (
        f"<article><section class=a><p>{NOISE}</section><section class=b><ul><li>one<li>two</ul>"
        "<table><tr><td>1 < 2<td>&lt;p&gt;&#233;</table><p><a href=x>a link</a>"
        f"<p>See {MENU}for more</section></article>"
    )
    blocks = [
        NOISE,
        "one",
        "two",
        "1 < 2",
        "<p>é",
        "a link",
        "See Home News About for more",
    ]
    assert PageLayout(page).main_text() == "\n\n".join(blocks)


def test_decodes_character_references_of_any_length():
    assert (
        PageLayout(f"&#{'0' * 5000}233; &#{'9' * 5000}; &#x41").main_text() == "é � A"
    )


HTML_FRAGMENTS = (
    "< > </ <p> <div </div> <b> </b> <nav> <h1> <!-- =\" ' x <a href>".split()
)


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    text = PageLayout(" ".join(fragments)).main_text()
    assert text == text.strip()


def make_non_semantic_page(page_id: int, article_words: int, comment_words: int) -> str:
    """Build a page where only length distinguishes the article from the comment."""
    return (
        f"<div class='k{page_id} q'><p>{generate_text(page_id, article_words)}</div>"
        f"<div class=z><p>{generate_text(page_id + 50, comment_words)}</div>"
    )


def test_host_vote_selects_article_over_longer_comments(spark):
    rows = [
        (n, f"https://me@One.test/{n}", make_non_semantic_page(n, 80, 10))
        for n in range(5)
    ]
    rows += [
        (n, "http://one.test/video", f"<div id=v><p>{generate_text(n, 20)}</div>")
        for n in (5, 6)
    ]
    rows += [(7, "http://one.test?x", make_non_semantic_page(7, 10, 80))]
    rows += [(8, "http://two.test", make_non_semantic_page(8, 10, 80))]
    pages = documents(spark, rows, PAGE_SCHEMA)
    assert collect_sorted_tuples(vote_on_paths(pages)) == [
        ("one.test", ["body div.k*.q", "body div#v"], 8)
    ]
    texts = dict(collect_sorted_tuples(extract_main_text(pages), "page_id", "text"))
    assert [texts[n] for n in (0, 5, 7)] == [
        generate_text(0, 80),
        generate_text(5, 20),
        generate_text(7, 10),
    ]
    assert texts[8] == generate_text(58, 80)


def test_applies_host_votes_above_broadcast_limit(spark):
    hosts = ["large"] * 120 + [f"small{n // 4}" for n in range(160)]
    rows = [
        (
            n,
            f"http://{host}.test",
            make_non_semantic_page(n, *((80, 10) if n % 4 else (10, 80))),
        )
        for n, host in enumerate(hosts)
        if host != "large" or n % 4 or n == 0
    ]
    with broadcast_limit(spark, 1000):
        actual = collect_sorted_tuples(
            extract_main_text(documents(spark, rows, PAGE_SCHEMA)), "page_id", "text"
        )
    assert actual == [(n, generate_text(n, 80 if n % 4 else 10)) for n, _, _ in rows]


def test_handles_edge_case_pages(spark):
    long_html = "<p>word" * 100_000
    nested_html = "<div>" * 20_000 + "deep 😀"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no url", f"<nav>{MENU}</nav><footer>Imprint"),
    ]
    rows += [
        (None, None, "plain text"),
        (4, "//a", long_html),
        *[(5, "http://b", nested_html)] * 2,
    ]
    assert collect_sorted_tuples(
        extract_main_text(documents(spark, rows, PAGE_SCHEMA))
    ) == [
        (None, None, "plain text", 10),
        (1, None, "", 0),
        (2, "", "", 0),
        (3, "no url", "", 0),
        (4, "//a", "\n\n".join(["word"] * 100_000), 599_998),
        *[(5, "http://b", "deep 😀", 6)] * 2,
    ]
    assert extract_main_text(documents(spark, [], PAGE_SCHEMA)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_folder):
    def extract_article(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_sample_rows(sample_folder, "pages")
    }
    assert (
        dict(collect_sorted_tuples(main_text(spark, sample_folder), "page_id", "text"))
        == expected
    )
