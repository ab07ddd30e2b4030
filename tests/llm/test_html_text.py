"""All pages below are made up for these tests."""

from enrichkit.llm import html_text

NOISE = '<nav><ul><li><a href="/a">Menu one</a><li><a href="/b">Menu two</a></ul></nav><div class="top-ad">Buy this now, it is cheap and good for you.</div>'
PAGES = {
    "<html><body>" + NOISE + "<article><h1>Title &amp; more</h1><p><b>First<br><p>Sec<i>ond</i>\n\n part &copy;.</p></article><footer>Imprint</footer>": "Title & more First Second part ©.",
    f"<body>{NOISE}<div><div id=main-text><p>One long paragraph of an article without any article element around it.</p>"
    "<p>And a second paragraph, which is also quite long and has <a href=x>a link</a> in it.</p></div></div>"
    "<div class='comments'><p>A reader says that this is all wrong and goes on for a very long time about it.</p></div></body>":
        "One long paragraph of an article without any article element around it. And a second paragraph, which is also quite long and has a link in it.",
    "<article><p>Ti.</p><script>var t='</p>';</script><style>p{}</style><form><input>Send</form><aside>See also</aside><p>B</article>": "Ti. B",
    "<article><nav><a>x</a><p>never closed</article>after": "after",
    "plain text &lt;b&gt; only": "plain text <b> only",
    "": "",
    "<!-- never closed <p>a</p>": "",
    "<p title=\"a > b\">kept</p><p title=\"broken>also kept</p>": "kept also kept",
    "<div>" * 3000 + "deep": "deep",
}


def test_main_text(spark):
    rows = [(i, html, "x") for i, html in enumerate([*PAGES, None, "<p>" + "word " * 100_000])]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string")
    texts = [r["text"] for r in html_text.with_main_text(pages).orderBy("page_id").collect()]
    assert texts == [*PAGES.values(), "", ("word " * 100_000).strip()]
    assert html_text.with_main_text(pages.limit(0)).count() == 0


def test_deeply_nested_links_are_links():
    text = ("A long paragraph of the page. " * 10).strip()
    teasers = "<div>" + "".join(f"<a href=/{i}><div><div><span><b><i>Teaser number {i} of this list of pages</i></b></span></div></div></a>" for i in range(5)) + "</div>"
    assert html_text.main_text(f"<body><div><p>{text}</p><p>{text}</p></div>{teasers}") == f"{text} {text}"
    assert html_text.main_text(f"<body><a name=top><div><p>{text}</p><p>{text}</p></div>") == f"{text} {text}"


def test_formulas_headings_and_sibling_articles_are_kept():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert html_text.main_text(f"<article><header><h1>Title</h1></header><p>So {formula} holds.</p></article>") == "Title So x=2 holds."
    first, second = (f"This is a paragraph of the {name} article." for name in ("first", "second"))
    articles = "".join(f"<article>{f'<p>{text}</p>' * 4}</article>" for text in (first, second))
    assert html_text.main_text(f"<header>Site name</header>{articles}<article><a href=x>More of this</a></article>") == " ".join([first] * 4 + [second] * 4)


def test_links_lower_density():
    page = html_text._Page("<div><p>some text of a page</p></div><div><a>some text of a page</a></div>")
    dense = dict(zip(page.tags, page.densities()))
    assert dense["p"] > 0 == dense["a"]


def test_wrappers_named_like_unwanted_parts_are_kept():
    text = " ".join(["A sentence of the article, which is long enough to be one."] * 5)
    side, comment = "<div class=sidebar><p>Beside the article.</p></div>", "<div class=comments><p>" + "A reader is of another opinion. " * 30 + "</p></div>"
    for body in (f"<article><p>{text}</p></article>", f"<main><p>{text}</p></main>", f"<div><p>{text}</p></div>"):
        for start, end in (("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='page has-sidebar'><div id=search-page>", "</div></div>"), ("<form id=aspnetForm><input>", "</form>")):
            assert html_text.main_text(f"<body>{NOISE}{start}{body}{side}{comment}{end}") == text
    teaser = "<div class=related><article><p>Another article.</p></article></div>"
    assert html_text.main_text(f"<article><div class=has-sidebar><p>{text}</p></div>{teaser}</article>") == text


def test_short_blocks_beside_the_densest_one_are_kept():
    long, short = ("A long paragraph of the page. " * 10).strip(), ("A short paragraph here. " * 4).strip()
    sections = f"<section>{f'<p>{long}</p>' * 5}</section><section><h2>Second part</h2>{f'<p>{short}</p>' * 2}</section>"
    links = "<div><a href=/a>Another page of this site</a> <a href=/b>And one more page</a></div>"
    page = f"<body>{NOISE}<h1>The heading</h1><div>{sections}</div>{links}</body>"
    assert html_text.main_text(page) == " ".join(["The heading", *[long] * 5, "Second part", short, short])
    loose = f"<body><div>Loose <b>text</b> with <a href=x>a link</a> before it.<div><p>{long}</p><p>{long}</p></div></div>{links}</body>"
    assert html_text.main_text(loose) == f"Loose text with a link before it. {long} {long}"
