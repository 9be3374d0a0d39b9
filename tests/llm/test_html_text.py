"""Tests for wrapper inference and main text extraction on synthetic HTML pages."""

import html
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import to_row_multiset, generate_text
from textmill.llm import queries
from textmill.llm.article_slots import find_article_blocks
from textmill.llm.html_text import extract_main_text
from textmill.llm.html_tokens import tokenize_html
from textmill.llm.wrappers import Node, build_page_expression

LAYOUTS = {
    "tags": "<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1></header>"
    "{body}<div class='ad-slot'>{advert}</div><section id=comments>{comments}</section></article>"
    "<aside>{advert}</aside></main><form><p>{advert}</p></form><footer>{advert}</footer>",
    "names": "<div class='page has-sidebar'><div class=cookieNotice>{advert}</div>{menu}<div class=post>"
    "<h1>{title}</h1><div class=entry>{body}</div></div><div class=sidebar>{advert}</div></div>",
    "nameless": "<div class=a>{menu}</div><div class=b>We use biscuits.</div><div class=c><h1>{title}</h1>"
    "<div class=d>{body}<div class=e>Tell a friend!</div></div><div class=f>{comments}</div></div>"
    "<div class=g>{advert}</div>",
    "tables": "<table><tr><td class=l>{menu}<td class=m><h1>{title}</h1>{body}<td class=r>{advert}</table>",
    "form": "<form id=page>{menu}<div class=c><h2>{title}</h2>{body}</div><div class=ad>{advert}</div></form>",
    "box": "{menu}<h1>{title}</h1><div class=content-sidebar-wrap><div class=c>{body}</div>"
    "<div class=sidebar><p>{advert}<p>{advert}</div></div>",
    "teasers": "<div class=c><h1>{title}</h1>{body}</div>"
    "<div class=more><article><h3><a href=/next>Next</a></h3><p>{advert}</p></article></div>",
    "blog": "<div class=top><h1>Site</h1>{menu}</div><div class=post><h2>{title}</h2><div class=entry>{body}"
    "<ins class=adsbygoogle>{advert}</ins></div><ol class=commentlist><li>{advert}</ol></div>",
}


def words(seed, n_words):
    return " ".join(generate_text(seed, n_words).split())


def page(layout, seed):
    tags = ["p", "p", "h2", "p", "blockquote", "p", "li", "li"][: 2 + seed % 7]
    blocks = [
        words(f"{seed} {i}", 4 if tag == "h2" else 40) for i, tag in enumerate(tags)
    ]
    body = "".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks))
    comment_template = "<div class=r{0}><h4>{1}</h4><p>{2}</p></div>"
    markup = LAYOUTS[layout].format(
        menu="".join(
            f"<li><a href='/{n}'>{words(seed + n, 1)}</a>" for n in range(3 + seed % 3)
        ),
        title=words(seed, 5),
        body=re.sub("<li>.*</li>", r"<ul>\g<0></ul>", body),
        advert=words(seed + 50, 12),
        comments="".join(
            comment_template.format(n, words(n, 2), words(seed * n, 45))
            for n in range(seed)
        ),
    )
    return markup, "\n\n".join([words(seed, 5), *blocks])


def extract_single_page_text(markup):
    expression, texts = build_page_expression(tokenize_html(markup), numbered=True)
    return "\n\n".join(texts[i] for i in find_article_blocks(expression))


def test_mismatches_become_slot_optional_and_repeated_nodes():
    pages = [
        "<h1>Books</h1><h2>A</h2><p>1</p><h2>B</h2><p>2</p>",
        "<h1>Books</h1><div>new</div><h2>C</h2><p>3</p><p>4</p>",
    ]
    wrapper = reduce(
        Node.absorb,
        (build_page_expression(tokenize_html(text), False)[0] for text in pages),
    )
    assert str(wrapper) == "page[h1[#fixed] div[#fixed]? (h2[#slot] p[#slot]+)+]"


def test_extracts_full_articles_without_boilerplate_per_host(spark):
    rows = [
        (f"https://{name}.example/{n}", *page(name, n))
        for name in LAYOUTS
        for n in range(9)
    ]
    paragraphs = [words(n, 300) for n in range(400)]
    rows += [rows[0], (None, *page("tags", 3)), ("???", None, ""), (rows[0][0], "", "")]
    rows += [
        (rows[0][0], "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs))
    ]
    duplicate_articles = (
        f"<article><p>Copy.</article><footer>{words(n, 9)}</footer>" for n in range(3)
    )
    rows += [
        ("http://copies.example", markup, "Copy.") for markup in duplicate_articles
    ]
    pages = spark.createDataFrame(rows, "url string, html string, wrapper string")
    pages = pages.selectExpr("*", "1 AS text", "2 AS host")
    assert to_row_multiset(extract_main_text(pages), "url", "html", "text") == Counter(
        rows
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_ignores_sidebar_when_article_is_missing(spark):
    render_sidebar = "<div class=sidebar><p>{}<p>{}</div>".format
    rows = [
        (f"<div class=c><p>{words(n, 20)}</div>", words(n, 20)) for n in range(3)
    ] + [("", "")]
    rows = [
        (body + render_sidebar(words(n + 5, 50), words(n + 9, 50)), text)
        for n, (body, text) in enumerate(rows)
    ]
    pages = spark.createDataFrame(rows, "html string, text string").selectExpr(
        "*", "'//a.example' AS url"
    )
    assert to_row_multiset(extract_main_text(pages), "html", "text") == Counter(rows)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just  text", "just text"),
        (
            "<P>a <B>b</B>c<br>d &amp;lt; &#233;&nbsp;1 < 2<p title='>'>e",
            "a bc d &lt; é 1 < 2\n\ne",
        ),
        (
            "<p>a<script>x='</p>'</script>b<!-- <p>c --><span hidden>d</span></i></div>",
            "ab",
        ),
        ("<title>t</title><nav>menu</nav><div class=ad>buy</div>", ""),
        ("<div>" * 5000 + "deep<p>er", "deep\n\ner"),
        ("<p>cut off<a href='", "cut off"),
        (
            "<p>a<h2 id=side-effects>Side effects</h2><p>b<h2 id=comments>c",
            "a\n\nSide effects\n\nb",
        ),
    ],
    ids=["bare", "inline", "unseen", "no article", "deep", "cut off", "anchor"],
)
def test_handles_malformed_html(markup, text):
    assert extract_single_page_text(markup) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <a> </a> <article> <header> <nav> <!-- < x y".split()


@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=2,
        max_size=5,
    )
)
def test_alignment_preserves_all_text_blocks(pages):
    wrapper = reduce(
        Node.absorb,
        (build_page_expression(tokenize_html(text), False)[0] for text in pages[1:]),
    )
    expression, texts = build_page_expression(tokenize_html(pages[0]), numbered=True)
    aligned = wrapper.prune(12).absorb(expression)
    assert sorted(n for node in aligned.walk() for n in node.blocks) == list(
        range(len(texts))
    )
    assert set(find_article_blocks(aligned)) <= set(range(len(texts)))


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    def extract_expected_text(markup):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = queries.table(spark, sample_dir, "pages").collect()
    actual = queries.page_texts(spark, sample_dir).select("page_id", "text")
    assert dict(actual.collect()) == {
        row.page_id: extract_expected_text(row.html) for row in pages
    }
