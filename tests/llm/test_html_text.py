"""Main text of made-up web pages, whose articles are known."""

import html
import random

from adlens.llm.html_text import extract_text, main_text

WORDS = "river stone market letter garden window summer morning bridge company".split()


def _sentences(rng, n):
    return " ".join(" ".join(rng.choices(WORDS, k=rng.randint(6, 12))).capitalize() + "." for _ in range(n))


def _page(rng, style):
    """(html, article) of a page with menus, adverts, notices and comments around the article."""
    blocks = ["A heading & more", _sentences(rng, 3), "Second heading", _sentences(rng, 1), "First point", "Second point, which is longer.",
              _sentences(rng, 5)]
    h, p, h2, q, a, b, r = (html.escape(t) for t in blocks)
    article = f"<h1>{h}</h1><p>{p}</p><h2>{h2}</h2><p>{q}<ul><li>{a}<li>{b}</ul><p><b>{r}</b><br></p>"
    links = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in WORDS[:6])
    comment = html.escape(_sentences(rng, 4))
    if style == "tags":
        page = (f"<head><title>{h}</title><style>p {{}}</style></head><body><header><p>{comment}</p></header><nav><ul>{links}</ul></nav>"
                f"<main><article>{article}</article></main><aside><p>{comment}</p></aside>"
                f'<section id="comments"><article><p>{comment}</p></article></section><footer>&copy; {h}</footer></body>')
    elif style == "classes":
        page = (f'<body class="has-sidebar"><div class="site-header">{comment}</div><div class="mainMenu">{links}</div>'
                f'<div class="cookie-notice"><p>{comment}</p></div><div class="content">{article}</div>'
                f'<div class="comment-list"><p>{comment}</p></div><form><p>{comment}</p><input></form></body>')
    else:  # nothing but positions, lengths and marks tells the parts apart
        page = f"<div><ul>{links}</ul></div><div><div>{article}</div></div><div><span>Home</span> | <span>Help</span></div>"
    return f"<!DOCTYPE html><html>{page}<script>var x = '</p>';</script>", "\n".join(blocks)


def test_finds_the_article_in_pages_of_different_make():
    rng = random.Random(4)
    for style in ("tags", "classes", "bare") * 20:
        page, article = _page(rng, style)
        assert main_text(page) == article, style


def test_broken_markup_and_character_references():
    page = "<article><h1>a &lt; b &amp c</h1><p><b>One&nbsp;two\n three &#233;t&eacute;.<p>Four</i> five<br>six.</div><p>seven &am"
    assert main_text(page) == "a < b & c\nOne two three été.\nFour five six.\nseven &am"
    assert main_text("plain words only") == "plain words only"
    assert main_text("<nav><a>x</a></nav><script>y") == "" == main_text("")
    assert main_text("<p>short</p>" + "<div>" * 5000 + "<p>deep.") in ("deep.", "short\ndeep.")


def test_every_row_keeps_its_place(spark):
    long = "<article>" + "<p>Some words, and more.</p>" * 100_000 + "</article>"
    rows = [(1, "u", long, "x"), (2, None, None, "x"), (None, "v", "", None), (3, "w", "<p>Hi.</p>", "x"), (3, "w", "<p>Hi.</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((tuple(r) for r in extract_text(pages).collect()), key=str)
    expected = "\n".join(["Some words, and more."] * 100_000)
    assert got == sorted([(1, "u", expected, len(expected)), (2, None, "", 0), (None, "v", "", 0), (3, "w", "Hi.", 3), (3, "w", "Hi.", 3)],
                         key=str)
    assert extract_text(pages.limit(0)).collect() == []
