import html
import re

from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.queries import page_texts, read_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, get_physical_plan, rows

LONG_PARAGRAPH = ("A sentence of the story. " * 14).strip()
MENU_HTML = "<div><a href=/>Home</a><br><a href='/x?a>b'>World news and more</a></div>"

# Synthetic HTML pages mapped to their expected main text. Several are deliberately malformed.
PAGES = {
    None: "",
    "": "",
    "<nav>Menu</nav><footer>Imprint</footer>": "",
    "plain 1 < 2 text": "plain 1 < 2 text",
    "<p>a&nbsp;&amp;\n b&#233;&#x41;<b>c</b>d &lt;p&gt;</p><P>e<br>f": "a & béAcd <p>\ne\nf",
    '<title>t</title><script>x="</p><p>no"</script><!-- <p>no --><p>yes<style>p{}': "yes",
    (
        f"{MENU_HTML}<div>Buy now</div><div><h1>Title</h1><p>{LONG_PARAGRAPH}</p><p>End.</p></div>"
        f"<div>Some small print</div>{MENU_HTML}"
    ): f"Title\n{LONG_PARAGRAPH}\nEnd.",
    (
        f"<section><h2>One</h2><p>{LONG_PARAGRAPH}</section><p>Caption</p><section><h2>Two</h2><p>{LONG_PARAGRAPH}"
    ): f"One\n{LONG_PARAGRAPH}\nCaption\nTwo\n{LONG_PARAGRAPH}",
    (
        f"<body class=sidebar><header>Site</header><form><div class='has-sidebar'><p>{LONG_PARAGRAPH}</p>"
        "<article><header><h1>Title</h1></header><p>Short.<div class=adSlot>Buy</div>"
        "<p hidden>no<p><a href=x>Link</a><footer>Tags</footer></article></div></form>"
        f"<div id=comments><article><p>{LONG_PARAGRAPH}</p></article></div><aside>{LONG_PARAGRAPH}</aside>"
    ): "Title\nShort.\nLink",
    (
        f"<div><h1>Title</h1>{f'<p>{LONG_PARAGRAPH}</p>' * 4}<div class=ad>Buy</div><p>End.</div>"
        f"<div><div><b>A reader</b><p>{LONG_PARAGRAPH}</div></div><article>A teaser</article>"
    ): "\n".join(["Title", *[LONG_PARAGRAPH] * 4, "End."]),
    "<ul><li class=share>no<li>yes</ul></b></div><a href='": "yes",
    "<div>" * 20_000 + "<p>word</p>" * 20_000: "\n".join(["word"] * 20_000),
    "<p>&#" + "9" * 5000 + ";": "\ufffd",
}


def test_extracts_full_main_text_without_boilerplate(spark):
    pages_df = with_conflicting_columns(
        make_df("page_id bigint, html string", enumerate(PAGES)), "text"
    )
    actual_df = extract_main_text(pages_df.union(pages_df)).select("page_id", "text")
    assert rows(actual_df) == sorted([*enumerate(PAGES.values())] * 2)
    assert "Exchange" not in get_physical_plan(actual_df)


def test_extraction_handles_empty_input(spark):
    assert rows(extract_main_text(make_df("html string", []))) == []


def test_extracts_articles_from_sample_pages(spark, larger_sample_dir):
    expected = []
    for page_id, url, page in read_table(spark, larger_sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert rows(page_texts(spark, larger_sample_dir)) == rows(expected)
