"""Tests for HTML tokenization, wrapper inference and main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lariat.llm import queries
from lariat.llm.html_tokens import LINK_TEXT, TEXT, tokenize
from lariat.llm.main_text import extract_site_main_texts
from lariat.llm.wrappers import infer_wrapper

# Site templates whose markup gives strong, weak or no hints about which part is the article.
TEMPLATES = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{paragraphs}"
        '<div class="share-bar">{advert}</div></article><section id="comments">{comments}</section></main>'
        "<aside><p>{advert}</p></aside><form><label>Mail</label><p>{advert}</p></form><footer>{notice}</footer>"
    ),
    "named": (
        '<div class="page sidebar-left"><div id="mainMenu">{menu}</div><div class="cookie-notice">{notice}</div>'
        '<h1>{title}</h1><div class="post-7">{paragraphs}</div><div class="sidebar"><p>{advert}</p></div>'
        '<div class="comments">{comments}</div></div>'
    ),
    "opaque": (
        '<div class="xa">{menu}</div>{sometimes}<div class="xb"><div class="xc"><h1>{title}</h1>{paragraphs}'
        '<p class="xd">{notice}</p><ul>{menu}</ul></div><div class="xe">{comments}</div></div>'
        '<div class="xf">{advert}</div>'
    ),
    "bare": (
        "<div>{menu}</div>{sometimes}<div><h1>{title}</h1>{paragraphs}<p>{notice}</p></div><div>{comments}</div>"
        "<div>{advert}</div><div><p>{notice} {notice} {notice} {notice}</p></div>"
    ),
    "table": (
        "<table><tr><td>{menu}<td><h1>{title}</h1>{paragraphs}<td><p>{advert}<tr><td colspan=3>{notice}</table>"
    ),
}
# Layouts where a naive longest-text heuristic fails, each paired with its expected text.
LAYOUTS = {
    "table with the same column names": (
        "<article><h1>{title}</h1><p>{first}<table><tr><th>Name<tr><td>{short}</table></article>",
        "{title} {first} Name {short}",
    ),
    "headings in headers": (
        "<header><h1>Site</h1></header><article><header><h2>{title}</h2><p>{junk}</header><p>{first}"
        "<section><header><h3>{short}</h3></header><p>{second}</section></article>",
        "{title} {first} {short} {second}",
    ),
    "teasers marked as articles": (
        "<div class=a><h1>{title}</h1><p>{first}</div><article><p>{junk}</article><article><p>{short}</article>",
        "{title} {first}",
    ),
    "one long comment": (
        "<div class=a><h1>{title}</h1><p>{first}</div><div class=b><p>{second} {junk} {junk}</div>",
        "{title} {first}",
    ),
    "comments inside the story": (
        "<div><h1>{title}</h1><p>{first}<h3>2 Kommentare</h3><div class=c><p>{junk}</div><div class=c>{short}</div>",
        "{title} {first}",
    ),
    "a section on comments": (
        "<article><h1>{title}</h1><p>{first}<h2>{number} comments</h2><p>{second}</article>",
        "{title} {first} {number} comments {second}",
    ),
    "a list and further reading": (
        "<article><h1>{title}</h1><p>{first}<ul><li>{short}</ul><p>{second}<h3>Related posts</h3>"
        "<ul><li><a href=1>{junk}</a><li><a href=2>{junk}</a></ul></article>",
        "{title} {first} {short} {second}",
    ),
    "wrapped headline and lead": (
        "<main><div class=a><h1>{title}</h1></div><div class=b><p>{short}</div><div class=c><p>{first}<p>{second}",
        "{title} {short} {first} {second}",
    ),
    "a form around the page": (
        "<form><nav>{junk}</nav><div><h1>{title}</h1><p>{first}</div>",
        "{title} {first}",
    ),
    "unseen text and controls": (
        "<article><h1>{title}</h1><p>{first}</p><div aria-hidden=true>{junk}</div><video>{junk}</video>"
        "<button><div>{short}</div></button><p>{second}</article>",
        "{title} {first} {second}",
    ),
}
TAG_SOUP = "<div> </div> <p> </p> <li> <td> <nav> <h1> <article> a b <".split()


def extract_main_texts(*pages: str) -> list[str]:
    return extract_site_main_texts([tokenize(page) for page in pages])


def test_infers_slots_optionals_and_repeats_from_mismatches():
    pages = [
        "<h1>Shop</h1><dl><dt>a<dd>1</dl><p>one",
        '<h1>Shop</h1><div class="sale">Sale</div><dl><dt>b<dd>2<dt>c<dd>3</dl><p>two',
    ]
    assert str(infer_wrapper(enumerate(map(tokenize, pages)))) == (
        '<h1> "Shop" </h1> (<div.sale> #text </div>)? '
        "<dl> ((<dt> #text </dt>)? (<dd> #text </dd>)?)+ </dl> <p> #text </p>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp; simple&#33;&#x21; &lt;p&gt; 1 < 2", "plain & simple!! <p> 1 < 2"),
        (
            "<p>un<b>bro</B>ken<br>next\n\t line</p><P>second",
            "unbroken next line second",
        ),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            '<p>See <a href="/x">this</a> page.<button>Like</button><span hidden>no</span></p>',
            "See this page.",
        ),
        (
            '<p>seen</p><p style="display: none">unseen</p><script>never closed <p>',
            "seen",
        ),
        (
            '<article class="has-comments"><h2 id="related-work">Work</h2><p>done',
            "Work done",
        ),
        (
            "<div><h1>T</h1><div>one</div><div>and two</div></div><div><p>end</p></div>",
            "T one and two",
        ),
        (
            "<h1>T</h1><p>a</p><div><p>body<p>text</div><div><p>more</div><div><ul><li>no</div>",
            "T a body text more",
        ),
        (
            "<article><p>story</p><article><p>a much longer reply</p></article></article>",
            "story",
        ),
        (
            "<div><p>story</p><div><h3>2 Comments</h3><p>a much longer reply</p><p>more</p></div></div>",
            "story",
        ),
        ("<nav>never closed<article><h1>T</h1><p>story</article>", "T story"),
        ("<nav>Home</nav><footer>Bye</footer>", ""),
        (
            '<p>Read <a class="sponsored" href="/x">Buy <b>now</b></a>on<small hidden>no</small>.',
            "Read on.",
        ),
        (
            '<p>A <strong class="notice">plain</strong> <a class="related" href="/ads">link</a>',
            "A plain link",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_single_page_with_malformed_or_semantic_markup(page, text):
    assert extract_main_texts(page) == [text]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TAG_SOUP)), min_size=1))
def test_assigns_each_text_token_to_exactly_one_slot(page_fragments):
    streams = [tokenize("".join(page)) for page in page_fragments]
    assigned_positions = sorted(
        block[:2]
        for node in infer_wrapper(enumerate(streams)).walk()
        for block in node.blocks
    )
    token_kinds = [
        (page, position, token[0])
        for page, tokens in enumerate(streams)
        for position, token in enumerate(tokens)
    ]
    assert assigned_positions == [
        (page, position)
        for page, position, kind in token_kinds
        if kind in (TEXT, LINK_TEXT)
    ]
    assert len(extract_site_main_texts(streams)) == len(streams)
