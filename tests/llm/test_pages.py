import hashlib
import time

import pytest

from fabscope.llm import html_text, warc_archive

LARGE = "<p>same page é</p>" * 100
# made-up pages: copies of a large and of a small payload, nulls, a repeated row and one URL for many pages
PAGES = [
    (1, "http://www.b.example.com/x", LARGE), (2, "https://a.example.com/", LARGE), (9, "https://a.example.com/", LARGE), (3, None, "small"), (4, "http://c.org:80/y", "small"),
    (5, "http://c.org/z", None), (6, "", ""), (6, "", ""), *[(100 + i, "http://hot.example.org/", f"page {i}") for i in range(40)]]


@pytest.mark.parametrize("block, part", [(512, 1 << 25), (4, 300)])
def test_archive_round_trip(spark, block, part):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = warc_archive.look_up(warc_archive.write_archive(pages, block_lines=block, part_bytes=part), pages)
    expected = []
    for i, _, html in PAGES:
        payload = (html or "").encode()
        refers = 9 if html == LARGE and i != 9 else None
        expected.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers else "response", refers))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_lookup_reads_only_what_is_asked_for(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    directory = warc_archive.write_archive(pages, block_lines=4, part_bytes=300)
    wanted = spark.createDataFrame([("https://hot.example.org/",), ("http://b.example.com/x",), ("http://unknown.org/",)], "url string")
    assert sorted(r["page_id"] for r in warc_archive.look_up(directory, wanted).collect()) == [1, *range(100, 140)]
    assert warc_archive.look_up(warc_archive.write_archive(pages.limit(0)), wanted).count() == 0


SEMANTIC = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><ul><li><a href=/>Home</a></ul></nav>
<article><header><h1>A &amp; B</h1></header><p>First <b>bold</b> text, with  words.<p>Second&nbsp;one.<ul><li>Item one<li>Item two</ul><form><label>Mail</label></form>
<div class="comments"><p>Nice, very nice, truly nice.</p></div></article><aside>More</aside><footer>Imprint</footer></body></html>"""
PLAIN = """<div id="menu"><a href=a>One</a> <a href=b>Two</a></div><div class="ad-box"><div class="ad">Buy, now, here!</div></div><div id="content"><h2>Head</h2><div>Long text, with many words,
and commas. It goes on, and on.</div><div>Another long one, also with commas, and more. Yes.</div></div><div class="cookie-notice">We use cookies, ok?</div>"""


@pytest.mark.parametrize("html, text", [
    (SEMANTIC, "A & B First bold text, with words. Second one. Item one Item two"),
    (PLAIN, "Head Long text, with many words, and commas. It goes on, and on. Another long one, also with commas, and more. Yes."),
    (None, ""), ("", ""), ("<script>x</script>", ""), ("just text", "just text"), ("<p>open <b>never closed", "open never closed"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


# made-up article of the tests below
STORY = """<h1>Head</h1><p>First of all, a long sentence, with commas. It goes on, and on.</p><p>Second, another one, just as long. It ends here, at last.</p>"""
STORY_TEXT = "Head First of all, a long sentence, with commas. It goes on, and on. Second, another one, just as long. It ends here, at last."
MENU = "<nav><a href=/>Home</a> <a href=/b>News</a></nav>"
FOOTER = "<footer>Imprint, and terms.</footer>"


@pytest.mark.parametrize("page", [
    f"<body><form action=x>{MENU}<article>{STORY}</article>{FOOTER}</form></body>",
    f"<body><form action=x>{MENU}<div>{STORY}</div><div class=comments><p>Nice, very nice.</p></div>{FOOTER}</form></body>",
    f"<body>{MENU}<div class='page has-sidebar'><div>{STORY}</div><div class=sidebar><p>More, and more.</p></div></div>{FOOTER}</body>",
    f"<body><form><div class=no-sidebar><main>{STORY}</main></div></form>{FOOTER}</body>",
    f"<body>{MENU}<span class=has-sidebar><div>{STORY}</div></span>{FOOTER}</body>",
    f"<head><title>T</title><div>{STORY}</div>{FOOTER}",
    f"<body><article>{STORY}</article><div id=comments>{'<p>I say, this is nice, very nice, and long. Yes, it is.</p>' * 20}</div></body>",
])
def test_names_do_not_hide_the_main_content(page):
    assert html_text.main_text(page) == STORY_TEXT


LONG = "A long sentence, with commas, goes on, and on. Then it ends, at last."
INTRO, CLOSING = "An introduction, of one sentence, stands here.", "A closing paragraph, also short, ends it."


@pytest.mark.parametrize("page, text", [
    (f"<h1>Head</h1><p>{INTRO}</p><div>{f'<p>{LONG}</p>' * 6}</div><p>{CLOSING}</p>", f"Head {INTRO} {' '.join([LONG] * 6)} {CLOSING}"),
    (f"<main><p>{INTRO}</p><div>{f'<p>{LONG}</p>' * 6}</div><h2>End</h2><p>{CLOSING}</p></main>", f"{INTRO} {' '.join([LONG] * 6)} End {CLOSING}"),
    *[(f"<div><p>{INTRO}</p>{start}{f'{item}{LONG}' * 12}{end}<p>{CLOSING}</p></div>", f"{INTRO} {' '.join([LONG] * 12)} {CLOSING}")
      for start, item, end in (("<ul>", "<li>", "</ul>"), ("<table>", "<tr><td>", "</table>"), ("<blockquote>", "<p>", "</blockquote>"))],
    (f"<div>{f'<p>{LONG}</p>' * 9}</div><ul><li>One<li>Two</ul><div><div>{LONG}</div></div>", f"{' '.join([LONG] * 9)} One Two {LONG}"),
    (f"<div>{'<a href=/>Home</a><br>' * 30}</div><div>{f'<p>{LONG}</p>' * 6}</div>", " ".join([LONG] * 6)),
])
def test_content_outside_the_largest_element(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("part, text", [
    (f"<section class=related-work><h2>Others</h2><p>{LONG}</p></section>", f"Others {LONG}"),
    (f"<p class=share-price>{LONG}</p>", LONG), (f"<div id=search-for-life><p>{LONG}</p></div>", LONG),
    ("<p>Then <math><msup><mi>x</mi><mn>2</mn></msup><annotation>x^2</annotation></math>, a square, is large, they say.</p>", "Then x2, a square, is large, they say."),
    ("<div class=related><a href=/>One</a><br><a href=/>Two</a></div>", ""), ("<div class='share social'><a href=/>Send</a></div>", ""),
])
def test_names_about_the_subject_do_not_hide_text(part, text):
    page = f"<body>{MENU}<article>{STORY}{part}<p>{LONG}</p></article>{FOOTER}</body>"
    assert html_text.main_text(page) == " ".join(filter(None, [STORY_TEXT, text, LONG]))


def test_deeply_nested_elements():
    texts = [f"Sentence {i}, of some length, ends here." for i in range(3000)]
    start = time.process_time()
    assert html_text.main_text("".join(f"<div>{t}" for t in texts)) == " ".join(texts)
    assert html_text.main_text("".join(f"<div class=notice>{t}" for t in texts))
    assert time.process_time() - start < 20  # several minutes if it grew with the cube of the depth


def test_extracted_rows(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = html_text.extract_text(pages).collect()
    assert len(got) == len(PAGES) and all(r["n_chars"] == len(r["text"]) for r in got)
