from tributary.llm.pages import Page, extract_main_text

# A made-up page with everything that does not belong to the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">menu</a></li></ul></nav><!-- <p>note</p> -->
<div class="cookie-notice">We use cookies</div><div class="page-12"><div class="ad">Buy</div>
<article class="post id-%d"><h1>Title &amp; more</h1><p><b>First&nbsp;part,
 second</b> line<br>third<p>Caf&eacute; &#x2014; &lt;b&gt;</p><form><p>Name</p><input></form><table><tr><td>a</td><td>b</td></tr></table>
<div class="comments"><p>Great post!</p></div></article><aside>More</aside></div><footer>&copy; me</footer></body></html>"""
TEXT = "Title & more\n\nFirst part, second line third\n\nCafé — <b>\n\na b"


def test_article_without_its_surroundings():
    page = Page(PAGE % 7)
    assert page.proposal() == "/html/body/div.page-0/article.id-0.post"
    assert page.text([page.proposal()]) == TEXT
    assert Page("<p>cut <b>off").text([]) == "cut off"
    assert Page("just text < 5 & more").text([]) == "just text < 5 & more"


def test_stray_quotes_and_formulas():
    assert Page("<p class=it's>hello</p><p title='a>b' data-x=\"c>d\">next</p>").text([]) == "hello\n\nnext"
    assert Page("<p class=\"open>one</p><p>two</p>").text([]) == "one\n\ntwo"
    assert Page("<p id = 'x' '>text \" = '</p>").text([]) == "text \" = '"
    assert Page("<p>where <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p>").text([]) == "where x=2 holds"


def test_names_that_an_article_uses_too():
    names = {"share-price": True, "related-work": True, "search-results-we-found": True, "side-effects": True, "related": False,
             "share-buttons": False, "x related-posts": False, "social_media": False, "sidebar-left": False, "post-comments": False}
    for name, stays in names.items():
        assert Page(f"<article><p>a</p><p class='{name}'>b</p></article>").text([]) == ("a\n\nb" if stays else "a"), name


def test_a_host_decides_for_its_pages(spark):
    # Made up: one page has so much unmarked text around its short article that it would be kept whole.
    usual = "<body><div class='x'>tip</div><div class='story'><p>" + "long text " * 50 + "</p></div></body>"
    short = "<body><div class='x'>" + "tip " * 50 + "</div><div class='story'><p>short</p></div></body>"
    rows = [(i, "https://user@a.example:80/x", usual, "h") for i in range(9)]
    rows += [(9, "https://A.example/y", short, "h"), (10, None, None, None), (11, "//b", "", None), (12, "x", "<p>t", None), (12, "x", "<p>t", None)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(docs).collect())
    assert got[9:] == [(9, "short", 5), (10, "", 0), (11, "", 0), (12, "t", 1), (12, "t", 1)]
    assert got[0][1] == ("long text " * 50).strip()


def test_titles_leads_and_sections_around_the_longest_part_stay(spark):
    # Made-up pages whose text is mostly in one inner container.
    body = "<div class='body'><p>" + "long text " * 50 + "</p></div>"
    long = ("long text " * 50).strip()
    layouts = [
        ("<article><h1>Title</h1><div class='lead'>Lead</div>%s<ul><li>Last</li></ul></article>", f"Title\n\nLead\n\n{long}\n\nLast"),
        ("<main><h1>Title</h1><article>%s</article><article class='teaser'><p>Other</p></article></main>", long),
        ("<div class='x'>tip</div><div class='post'><h1>Title</h1><div><p>Lead</p></div>%s<section><ul><li>More</li></ul></section></div>",
         f"Title\n\nLead\n\n{long}\n\nMore"),
        ("<div class='post'>%s<div><h3><a href='/a'>Elsewhere</a></h3></div></div>", long),
    ]
    rows = [(i, f"http://h{i}.example/", f"<body>{layout % body}</body>") for i, (layout, _) in enumerate(layouts)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: text for i, (_, text) in enumerate(layouts)}


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
