"""Test that the full article text is extracted from a range of synthetic page layouts."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from deedmart.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    gaussian_smooth,
)
from deedmart.session import create_local_dataframe
from tests.llm.corpus import generate_words

TITLE = "A title"
PARAGRAPHS = [
    " ".join(generate_words(count, count)) for count in (60, 2, 1, 3, 90, 45, 1)
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word} and more</a></li>'
        for word in generate_words(8, 0)
    )
    + "</ul>"
)
COMMENT_TEXT = " ".join(generate_words(70, 7))
COMMENTS = f"<div><b>someone</b> wrote<p>{COMMENT_TEXT}</p></div>" * 6

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<aside>{COMMENT_TEXT}</aside><footer>Filed under news</footer></article>
        <section id="comments">{COMMENTS}</section></main><footer>{COMMENT_TEXT}</footer>""",
    "named boxes": f"""<body class="has-sidebar"><div class="cookieBanner">{COMMENT_TEXT}</div><div class="post">{ARTICLE_HTML}
        <div class="ad-slot">{COMMENT_TEXT}</div><form><label>Mail</label><input></form></div>
        <div class="sidebar"><p>{COMMENT_TEXT}</div><ol class="commentlist">{COMMENTS}</ol>""",
    "nameless boxes": f"""<div>{LINKS}</div><div>We use cookies.</div><div><div class="a">{ARTICLE_HTML}{LINKS}</div>
        <div class="b"><h3>About</h3><p>A few words on us.</p>{LINKS}</div><div>{COMMENTS}</div></div>
        <div>(c) us</div>""",
    "title apart": f"<div>{LINKS}</div><div><h1>{TITLE}</h1><div class='x'>{BODY}</div><div>{COMMENTS}</div></div>",
    "an entry header": f'<div class="header">Site</div><div><div class="entry-header"><h1>{TITLE}</h1></div>{BODY}',
    "a table": f"<table><tr><td colspan=2>Site<tr><td>{LINKS}<td>{ARTICLE_HTML}<td>Buy now<p>Cheap<tr><td>(c) us</table>",
    "a box per paragraph": f"<div>{LINKS}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>(c) us</div>",
    "line breaks": f"<div>{LINKS}</div><div><h1>{TITLE}</h1>{'<br> <br/>'.join(PARAGRAPHS)}</div>",
    "sections": f"<div><h1>{TITLE}</h1><section>{BODY.replace('</p>', '</p></section><section>', 4)}</section></div>",
    "a form around it all": f'<form><div class="menu">{LINKS}</div><div class="content-sidebar">{ARTICLE_HTML}</div></form>',
    "no end tags": f'<p class="ad">{COMMENT_TEXT}<h1>{TITLE}</h1>{BODY.replace("</p>", "<b>")}<!-- <p>open <a href="',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>var end = "</p>";</script></head>'
    assert main_text(head + LAYOUTS[layout]).split("\n\n") == [TITLE, *PARAGRAPHS]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F600; <b>bo</b>ld<br>on </p>",
            "a&b <i> é😀 bold on",
        ),
        ('<pre>x = 1\n<span class="comment"># one</span></pre>', "x = 1 # one"),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        (
            "<p>seen<span hidden>no</span><i style='display: none'>no</i><noscript>no</noscript>",
            "seen",
        ),
        (
            "<article><p>Read <a href=x>this</a> today.<ul><li>one<li>two</ul>",
            "Read this today.\n\none\n\ntwo",
        ),
        (f"<nav>{LINKS}</nav><footer>(c) us</footer>", ""),
        (f"<![odd]></div></p><p>x &#{'9' * 5000};", "x \N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep" + "<a" * 20_000, "deep"),
    ],
    ids=range(8),
)
def test_extracts_text_from_valid_and_malformed_markup(html, text):
    assert main_text(html) == text


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = gaussian_smooth(np.array([1.0, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0]))
    assert np.flatnonzero(ratios >= cluster_threshold(ratios)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>é😀"),
        (3, "<p>x"),
        (3, "<p>x"),
        (4, "<p>word</p>" * 30_000),
    ]
    pages = create_local_dataframe(
        spark, rows, "page_id bigint, html string"
    ).withColumn("text", lit(0))
    assert [
        row.n_chars for row in extract_main_text(pages).orderBy("page_id").collect()
    ] == [2, 0, 0, 1, 1, 179_998]
    assert extract_main_text(pages.filter("false")).isEmpty()
