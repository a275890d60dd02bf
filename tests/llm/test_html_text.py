import re

import pytest

from epiquery.llm.html_text import extract_pages, main_text

# made-up pages
ASIDES = (
    "<nav><ul><li><a href='/a'>Menu</a></li></ul></nav>", "<header>Site name</header>", "<footer>&copy; site</footer>",
    "<div class='sidebar'><p>More, more, and more of this.</p></div>", "<div class=ad>Buy now</div>", "<div id='cookie-notice'>We use cookies.</div>",
    "<form><label>Mail</label><input name=x></form>", "<script>var t = '</p><p>no';</script>", "<style>p{margin:0}</style>", "<!-- <p>no</p> -->",
    "<section class='comments'><p>First, I say, this is a long, long comment by a reader.</p></section>",
)


@pytest.mark.parametrize("wrap", ["article", "main", "div"])
def test_only_the_article_is_kept(wrap):
    body = "<h1>A title</h1><p>One, two &amp; <b>thr</b>ee,\n  and a long enough sentence.<br>Next line.<p><i>Short.</i></p>"
    asides = "".join(ASIDES)
    page = f"<!DOCTYPE html><html><head><title>no</title></head><body>{asides}<{wrap}>{body}{asides if wrap != 'article' else ''}</{wrap}>{asides}</body></html>"
    assert main_text(page) == "A title One, two & three, and a long enough sentence. Next line. Short."


def test_an_article_in_several_parts_is_kept_whole():
    body = "".join(f"<p>Paragraph {i} is long, as it should be, and tells a part of the story in plain words.</p>" for i in range(10))
    links = "<div><a href='/a'>One</a> | <a href='/b'>Two</a></div>"
    parts = f"<div>A title</div><div class=lead><p>Short standfirst.</p></div>By <b>a writer</b>{{}}<div><p>The end.</p></div>{links}"
    expected = " ".join(["A title Short standfirst. By a writer", *re.findall("<p>(.*?)</p>", body), "The end."])
    for text in (f"<div>{body}</div>", f"<div><div>{body}</div></div>"):
        assert main_text(f"<body>{''.join(ASIDES)}{links}{parts.format(text)}</body>") == expected


def test_ordinary_names_and_attributes_keep_the_article():
    pages = {
        '<div class="content has-sidebar"><p>Text, of it.</p></div>': "Text, of it.",
        '<div class="no-sidebar"><article><p>Text.</p></article></div>': "Text.",
        '<div class="modal"><article><p>Text.</p></article></div><div class=related>More</div>': "Text.",
        '<article><h2 id="share-prices">Prices</h2><h2 id=share>Share</h2><section id="related-work"><p>Work.</p></section></article>': "Prices Share Work.",
        """<p title="a > b">Hello</p><p title = 'x > "y"'>you</p><p title="open>there</p>""": "Hello you there",
        '<main><p>Text.</p><article class="comment"><p>I say, no.</p></article><div class="site-footer">Us</div></main>': "Text.",
        "<main><header><h1>Title</h1></header><p>Text.</p></main>": "Title Text.",
        "<header><h1>Site</h1></header><main><header>Site</header><p>Text.</p></main>": "Text.",
        '<div class="related-posts"><article>Other</article></div><article>Text.</article>': "Text.",
    }
    assert {page: main_text(page) for page in pages} == pages


def test_odd_pages():
    assert [main_text(p) for p in (None, "", "<p>", "<div" * 3, "plain  text", "a < b")] == ["", "", "", "", "plain text", "a < b"]
    assert main_text("<p>" * 2000 + "x") == "x"
    assert main_text("<table><tr><td>a<td>b<tr><td>c</table>") == "a b c"
    long = "word, " * 200_000
    assert main_text(f"<article><p>{long}</p></article>") == long.strip()


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", "<p>é</p>", 9), (1, "u", "<p>é</p>", 9), (None, None, None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars long")
    assert sorted((r["text"], r["n_chars"]) for r in extract_pages(df).collect()) == [("", 0), ("é", 1), ("é", 1)]
    assert extract_pages(df.limit(0)).count() == 0
