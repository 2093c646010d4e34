"""Tests for main text extraction on dataset pages, held-out layouts and handwritten HTML."""

import html
import random
import re
from itertools import compress

import pytest

from aidsift.llm import queries
from aidsift.llm.dom import Nodes
from tests.llm.support import generate_text, table

TITLE = generate_text(1, 6)
FIRST = generate_text(2, 70)
SECOND = generate_text(3, 45)
ASIDE = generate_text(4, 40)
LINKS = "".join(f'<li><a href="/{n}">Page {n}</a>' for n in range(6))
COMMENTS = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(n, 35)}</p></div>" for n in range(5, 9)
)
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><nav><ul>{LINKS}</ul></nav></header>
        <div role="dialog" class="cookieConsent"><p>{ASIDE}</p></div>
        <main><article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad-box">{generate_text(9, 9)}</div><p>{SECOND}</p></article>
        <section id="comments"><h2>Comments</h2>{COMMENTS}</section></main>
        <aside><p>{ASIDE}</p></aside><form><label>Mail</label><input></form><footer>(c)</footer>""",
    "class names": f"""<div id="topNav"><ul>{LINKS}</ul></div><div class="wrap with-sidebar">
        <div class="post"><h1>{TITLE}</h1><div class="post-body"><p>{FIRST}<p>{SECOND}</div></div>
        <div class="user-comments">{COMMENTS}</div><div class="sidebar"><p>{ASIDE}</div></div>
        <div class="page-footer">{generate_text(9, 12)}</div>""",
    "no hints": f"""<div class="q1"><ul>{LINKS}</ul></div><div class="q2">
        <div class="q3"><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div class="q4">{COMMENTS}</div></div><div class="q5">{generate_text(9, 8)}</div>""",
}


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b>\n &amp;&#233;&lt;p&gt; <i>c<br>d", ["ab &é<p> c", "d"]),
        ('<P title="x>y">1 < 2<!-- <p>no --></P><STYLE>p{}</STYLE>', ["1 < 2"]),
        (
            "<p>a<span hidden><span>x</span>y</span>b<p style='display: none'>z<p>c",
            ["ab", "c"],
        ),
        ("<ul><li>a<li>b<button>x</ul><svg/>c", ["a", "b", "c"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=["inline", "stray marks", "hidden", "unclosed", "overlong reference"],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert list(filter(None, Nodes.parse([page]).text)) == blocks
