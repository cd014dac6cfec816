"""Main text of made-up pages whose article is known."""

from __future__ import annotations

import html
import random

from helpers import PAGES, by_id, prose
from pyspark.sql import functions as F

from marquee.llm.html_text import extract_text, main_text


def page(seed, wrap):
    rng = random.Random(seed)
    blocks = [" ".join(prose(seed * 50 + i, rng.choice([2, 5, 60, 90])).split()) for i in range(9)]
    body = "".join(f"<p class='x>y'>{html.escape(b).replace(' ', '  ', 1)}" + rng.choice(["</p>", "", "<br>"]) for b in blocks)
    side = "<div class='ad'><p>Buy now</p></div><script>var a = '<p>no</p>';</script>"
    page_ = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>
      <nav><ul><li><a href="/a">Home</a><li><a href="/b">About</a></ul></nav><div id="cookie-notice">We use cookies</div>
      {wrap[0]}{body[: len(body) // 2]}{body[len(body) // 2 :]}{wrap[1]}{side}<section class="comments"><p>First!</p></section>
      <form>Search <input name=q></form><aside>More</aside><footer>&copy; 2024</footer></body></html>"""
    return page_, "\n".join(b for b in blocks if b)


def test_article_is_kept_whole_and_alone():
    for seed in range(12):
        for wrap in (("<article>", "</article>"), ("<main><div>", "</div></main>"), ("<div class='content'>", "</div>")):
            got, want = (f(*page(seed, wrap)) for f in (lambda p, w: main_text(p), lambda p, w: w))
            assert got == want


def test_elements_named_like_side_elements_keep_the_main_text_they_hold():
    text = "\n".join(" ".join(prose(i, 60).split()) for i in range(4))
    body = "".join(f"<p>{html.escape(t)}</p>" for t in text.split("\n"))
    menu, comments = "<div class='sidebar'><p>More to read</p></div>", "<div id='comments'><article><p>First!</p></article></div>"
    for name in ("content has-sidebar", "nav-layout", "header-fixed share", "comments-open"):
        for inner in (body, f"<article>{body}</article>", f"<article><div class='share-area'>{body}</div></article>"):
            assert main_text(f"<body><div class='{name}'>{inner}{menu}{comments}</div><footer>f</footer>") == text
    headline = "<div class='article-header'><h1>Headline</h1></div>"
    for page_ in (f"<article>{headline}{body}</article>", f"<div>{headline}{body}</div>", f"<main><div class=header><h1>Headline</h1></div>{body}</main>"):
        assert main_text(page_) == f"Headline\n{text}"
    # Long reader comments and teasers of other articles are still left out.
    assert main_text(f"<article><p>Short</p></article><div class='comments'>{body}</div>") == "Short"
    assert main_text(f"<article>{body}</article><div class='related'><article>Teaser</article></div>") == text


def test_short_parts_of_articles_are_kept():
    text = " ".join(prose(1, 90).split())
    boxes = "<div class='ad'>Buy</div><div class='share'>Share</div><form>Subscribe</form>"
    assert main_text(f"<article><p>{text}</p>{boxes}<p>The end.</p></article>") == f"{text}\nThe end."
    assert main_text(f"<article>{text}</article><p>Elsewhere</p><article>Brief news</article>") == f"{text}\nBrief news"


def test_the_curve_finds_text_in_pages_without_telling_names():
    blocks = [" ".join(prose(i, 60).split()) for i in range(4)]
    menu, foot = "<div>Home</div><div>About</div><div>Login</div>", "<div>Imprint</div><div>Terms</div>"
    linked = "<div><a href=/a>A list of many other articles that one may want to read next</a></div>" * 4
    for element in ("p", "div"):
        body = "".join(f"<{element}>{html.escape(b)}</{element}>" for b in [*blocks[:2], "A short one", *blocks[2:]])
        text = "\n".join([*blocks[:2], "A short one", *blocks[2:]])
        assert main_text(f"<body>{menu}<div>{body}</div>{foot}</body>") == text
        assert main_text(f"<body>{linked}<div>{body}</div>{linked}</body>") == text
        advert = "<div class=ad>Buy</div>" * 3
        assert main_text(f"<div><h1>Headline</h1>{advert}{body}</div>{foot}") == f"Headline\n{text}"


def test_quotes_in_attributes():
    assert main_text("<p x=it's>a</p><p y='>' z=\">\">b</p><p title=\"it's\">c</p>") == "a\nb\nc"
    assert main_text("<p " + 'x="1" ' * 5_000) == " ".join(("<p " + 'x="1" ' * 5_000).split())


def test_a_head_may_stay_open():
    for start in ("<head><title>T</title><body>", "<html><head><meta charset=utf-8><style>p{}</style><title>T</title>", "<head><script>a</script></head><body>"):
        assert main_text(f"{start}<article><p>a b</p></article>") == "a b"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> </p>") == main_text("<nav>a") == ""
    assert main_text("no markup &lt;b&gt;\xa0 here") == "no markup <b> here"
    assert main_text("<article><h1>Title</h1>" + "<p>a b</p>" * 30_000).count("\n") == 30_000
    assert main_text("<article><p>cut off in the mid") == "cut off in the mid"
    assert main_text("<" * 20_000) == "<" * 20_000


def test_extract_text_keeps_rows_and_columns(spark):
    rows = [(1, "u", "<p>a&amp;b</p>"), (1, "u", "<p>a&amp;b</p>"), (None, None, None)]
    pages = spark.createDataFrame(rows, PAGES).withColumn("text", F.lit("clash"))
    got = extract_text(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted((r.page_id or 0, r.text) for r in got.collect()) == [(0, ""), (1, "a&b"), (1, "a&b")]
    assert by_id(extract_text(spark.createDataFrame([], PAGES)), "page_id") == {}
