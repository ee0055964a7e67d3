from marketbars.llm.wrappers import extract_text, main_text, wrapper

PAGE = """<html><head><title>t</title><script>if (a < b) "</p>"</script></head><body>
<header>Site</header><nav><a>Menu</a></nav><div class="top-banner">Buy {0}</div>
<div class="page"><div id="story-{0}"><h1>Title &amp; {0}</h1><p>First  paragraph
of {0}<br>goes on<p>Second <b>bold {0}</b> text<ul><li>one<li>two {0}</ul></div>
<div class="comments"><p>A reader's long comment about {0}, which is no part of the text at all.</p></div></div>
<form>Mail <input></form><aside>Related {0}</aside><footer>&copy; {0}</footer></body></html>"""


def expected(name):
    return f"Title & {name}\nFirst paragraph of {name} goes on\nSecond bold {name} text\none\ntwo {name}"


def test_text_is_found_in_the_slot_that_varies(spark):
    names = ["0a", "1b", "2c", "3d", "4e"]
    rows = [(i, f"http://host.org/{i}", PAGE.format(x)) for i, x in enumerate(names)] + [(9, "http://other.org/", PAGE.format("z"))]
    found = {r["page_id"]: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i]["text"] for i in (0, 1, 2, 3, 4, 9)] == [expected(x) for x in [*names, "z"]]
    assert found[0]["n_chars"] == len(expected("0a"))


def test_constant_parts_outside_the_slot_are_template():
    page = "<body><div><p>Welcome to this site, as on every page of it.</p></div><div class='x'><p>Text {0} about {0}, {0} and {0}</p></div></body>"
    pages = [page.format(x * 20) for x in "abc"]
    assert main_text(pages[0], wrapper(pages)) == "Text {0} about {0}, {0} and {0}".format("a" * 20)


def test_headline_intro_and_sections_beside_the_body_are_kept():
    page = """<body><div>Welcome to this site</div><article><h1>Title {0}</h1><div class='intro'>Intro {0}</div>
<div class='entry-content'><p>{1}</p></div>{2}</article></body>"""
    pages = [page.format(x, f"Long text about {x}. " * 20, "") for x in "abc"]
    # Only the last page, which the wrapper is not learned from, has one more section.
    pages.append(page.format("d", "Text", "<section>More</section>"))
    way = wrapper(pages[:3])
    assert main_text(pages[0], way) == "Title a\nIntro a\n" + ("Long text about a. " * 20).strip()
    assert main_text(pages[3], way) == "Title d\nIntro d\nText\nMore"


def test_text_beside_the_only_varying_node_is_kept_where_it_is_not_the_templates():
    page = "<body><div>{0}</div><div class='x'><p>Text {1}</p></div></body>"
    way = wrapper([page.format("Welcome", x) for x in "abc"])
    assert main_text(page.format("Welcome", "d"), way) == "Text d"
    assert main_text(page.format("Intro", "d"), way) == "Intro\nText d"


def test_every_template_of_a_host_has_its_wrapper(spark):
    common = "<body><div class='wide'><div class='page'><p>Text {0}</p></div></div></body>"
    rare = """<body><div>Stories of the week</div><div class='wide'><div class='page'><p>Caption {0}</p></div>
<div class='story'><p>Story {0}</p></div></div></body>"""
    alone = "<body><div>Stories of the week</div><section><p>Single {0}</p></section></body>"
    pages = [common.format(i) for i in range(60)] + [rare.format(i) for i in range(60, 63)] + [alone.format(63)]
    rows = [(i, f"http://host.org/{i}", html) for i, html in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(60)] == [f"Text {i}" for i in range(60)]
    assert [found[i] for i in range(60, 63)] == [f"Caption {i}\nStory {i}" for i in range(60, 63)]
    assert found[63].endswith("Single 63")


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<p>cut off <a href='x", "<b>" * 3_000 + "deep", "<div><footer>only</footer></div>", "</p></div><td>stray", "&lt;p&gt; &#233;&nbsp;x"]
    rows = [(i, None if i % 2 else "http://h/", html, "taken") for i, html in enumerate(pages)] + [(2, "http://h/", "plain text", "taken")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = sorted((r["page_id"], r["text"]) for r in extract_text(frame).collect())
    assert found == [(0, ""), (1, ""), (2, "plain text"), (2, "plain text"), (3, "cut off"), (4, "deep"), (5, ""), (6, "stray"), (7, "<p> é x")]
    assert extract_text(frame.limit(0)).count() == 0


def test_parts_are_known_by_their_names():
    page = "<div class='article-header'><h1>Title</h1></div><p>Text</p><div class='{}'>no text</div>"
    for name in ("sideBar", "adBox", "cookie-notice", "site-header", "x comments-area"):
        assert main_text(page.format(name), []) == "Title\nText", name
    for name in ("long-form", "shadow", "body"):
        assert main_text(page.format(name), []) == "Title\nText\nno text", name


def test_very_deep_elements_are_read_like_others():
    deep = "<div>" * 250 + "<p>One</p>and<footer><b>no text</b></footer><script>no()</script><p>Two <i>b</i> c</p>" + "</div>" * 250
    assert main_text(deep, []) == "One\nand\nTwo b c"
    assert main_text("<div hidden>" + "<div>" * 250 + "</div>" * 250 + "no text</div>Shown", []) == "Shown"
    assert main_text("<i><div>" + "<b>" * 50_000 + "</i>" * 50_000 + "Text", []) == "Text"


def test_names_are_hints_only():
    # Layouts whose names could be mistaken for those of menus, comments or adverts.
    text = "<p>The text of the page, which is read.</p>"
    for layout in (
        "<div class='content has-sidebar'>{}</div>",
        "<div id='page' class='site no-sidebar'><div class='entry'>{}</div></div>",
        "<div class='post comments-open'>{}</div>",
        "<form id='aspnetForm'><div>{}</div></form>",
        "<article><section id='related-work'>{}</section></article>",
        "<article><div class='topic-social'>{}</div></article>",
        "<div class='banner-free'><main>{}</main></div>",
        "<div class='menu'><article>{}</article></div>",
        "<main><header>{}</header></main>",
        "<div class='navbar-fixed sharing'>{}</div>",
    ):
        assert main_text(layout.format(text), []) == "The text of the page, which is read.", layout


def test_parts_beside_the_article_go():
    article = "<div class='post comments-open has-sidebar'><h1>Title</h1><p>Short text.</p>{}</div>"
    for part in (
        "<div class='related-posts'><a href='/1'>Another story</a></div>",
        "<div class='comments'><p>A reader's comment, which is much longer than the text of the page itself.</p></div>",
        "<div id='comment-list'><div>A reader's comment, which is much longer than the text of the page.</div></div>",
        "<div class='cookie-notice'>This site keeps cookies, as this notice says in more words than the text has.</div>",
        "<form>Your address <input></form>",
        "<div class='sideBar'><a>One</a> and <a>two</a></div>",
        "<div class='topic-social'><a>Send</a> <a>Print</a></div>",
    ):
        assert main_text(article.format(part), []) == "Title\nShort text.", part
