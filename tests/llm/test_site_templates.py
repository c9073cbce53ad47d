import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalogspark.llm.main_text import MainText
from catalogspark.llm.queries import page_texts
from catalogspark.llm.site_templates import extract_main_text
from tests.llm.corpora import collect_by_id, generate_zipf_text, with_dirty_data
from tests.support import read_stored_rows

ARTICLE_TEXT = (
    "The harbour reopened on Monday, after a winter of repairs to its outer wall."
)


def create_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "page_id long, url string, html string"
    ).coalesce(3)


def extract_text(markup):
    page = MainText(markup)
    page.remove_furniture()
    return page.text()


def build_non_semantic_page(page_id, article):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    return f"""<div data-n={page_id}><div>Welcome to our site</div><span>Open daily</span></div>
        <div>{article}</div><div><p>Page {page_id}</p></div><p>Write to <b>us</b> any time</p>"""


def test_extracts_articles_from_sample_data(spark, data_dir):
    rows_by_id = collect_by_id(page_texts(spark, data_dir))
    input_pages = read_stored_rows(data_dir, "pages")
    assert len(rows_by_id) == len(input_pages)
    for page in input_pages:
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert rows_by_id[page["page_id"]][1:4] == (page["url"], text, len(text))


def test_template_includes_only_content_repeated_within_host(spark, finely_divided):
    urls = [
        "https://Shop.example.org/a",
        "http://me@shop.example.org:80?b",
        "shop.example.org/c",
    ]
    urls += ["https://other.example.org/", None, None, None]
    rows = [
        (url, build_non_semantic_page(n, f"Story {n} for <b>us</b>"))
        for n, url in enumerate(urls)
    ]
    rows_by_id = collect_by_id(extract_main_text(create_pages_df(spark, rows)))
    for page_id in range(len(urls)):
        article_text = f"Story {page_id} for us\nPage {page_id}"
        full_text = (
            f"Welcome to our site\nOpen daily\n{article_text}\nWrite to us any time"
        )
        assert rows_by_id[page_id].text == (article_text if page_id < 3 else full_text)
        assert (rows_by_id[page_id].template_subtrees > 0) == (page_id < 3)


def test_template_excludes_duplicated_and_quoted_articles(spark):
    articles = [
        *[f"<p>{ARTICLE_TEXT}"] * 30,
        *(f"<p>{generate_zipf_text(n, 9)}" for n in range(10)),
    ]
    articles += [
        f"<p>{generate_zipf_text(n, 8)}<p>A much quoted line" for n in range(10)
    ]
    markups = [
        f"<nav>{n}</nav><article>{article}<p>Tell a friend"
        for n, article in enumerate(articles)
    ]
    rows_by_id = collect_by_id(
        extract_main_text(
            create_pages_df(spark, [("//a.example", markup) for markup in markups])
        )
    )
    assert [rows_by_id[page_id].text for page_id in sorted(rows_by_id)] == [
        article.removeprefix("<p>").replace("<p>", "\n") for article in articles
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        "<header><h1>Site</h1></header><nav>Home</nav><aside>More</aside><footer>End</footer>",
        '<div class="cookie-notice">We use cookies</div><div id="sideBar ad_2">Buy</div>',
        '<section id="comments"><article><p>First!</p></article></section>',
        "<div><h3>2 comments</h3><div>Nice</div><div>Agreed</div></div>",
        "<form><label>Name</label><textarea><p>x</textarea><select><option>a</select></form>",
        "<script>if (a < b) write('</p><p>no')</script><STYLE>p>a{}</STYLE><!-- <p>no</p> -->",
        '<ul><li><a href="/">Home</a><li><a href="/b">About us</a></ul>',
        '<div role="navigation">Go</div><p hidden>no</p><p style="display: none">no</p>',
    ],
)
@pytest.mark.parametrize("wrapper", ["div", "article", "main"])
def test_removes_boilerplate_from_single_page(furniture, wrapper):
    article = f"<{wrapper}><h1>News</h1><p>{ARTICLE_TEXT}</p></{wrapper}>"
    assert (
        extract_text(f"<title>T</title><body>{furniture}{article}{furniture}")
        == f"News\n{ARTICLE_TEXT}"
    )
    assert extract_text(f"{furniture}<p>{ARTICLE_TEXT}</p>") == ARTICLE_TEXT


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600; &amp;amp; x&nbsp;\n y",
            "a&b <p> é😀 &amp; x y",
        ),
        (
            "<p>un<b>brok</b>en <i>and</i> <a href=x>linked</a> too.",
            "unbroken and linked too.",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        ('<p title="a > b">1 < 2 <img alt=">"> 3<br/>4</b></div> 5', "1 < 2 3\n4\n5"),
        (
            "<article><header><h1>Top</h1></header>Body<footer>Tags</footer></article>",
            "Top\nBody",
        ),
        (
            '<form><div class="sidebar-layout"><h1>Title</h1><p>Body</div></form>',
            "Title\nBody",
        ),
        ('<div class="post tag-cookies has-comments shadow">Recipe</div>', "Recipe"),
        ('<p class="ad">Buy<p>Read <span class=ad>now </span>on', "Read on"),
        ("plain text", "plain text"),
        ("<p>cut off<script>var x", "cut off"),
    ],
)
def test_extracts_text_blocks(markup, text):
    assert extract_text(markup) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' x&", *"<p> </p> <b> </b> <li> <h1> <!--".split()])
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    lines = extract_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(20_000)]
    markups = [
        None,
        "",
        "<nav>only a menu</nav>",
        "<p>".join(lines),
        "<div>".join(lines),
    ]
    rows = [
        *(("http://a.example/", markup) for markup in markups),
        ("", "x"),
        ("::", "x"),
    ]
    rows_by_id = collect_by_id(
        extract_main_text(with_dirty_data(create_pages_df(spark, rows)))
    )
    long_text = "\n".join(lines)
    assert [rows_by_id[page_id].text for page_id in sorted(rows_by_id)] == [
        "",
        "",
        "",
        long_text,
        long_text,
        "x",
        "x",
    ]


def test_replaces_invalid_bytes_and_character_references(spark):
    # The invalid UTF-8 byte and out-of-range character reference are intentional.
    markup = b"<p>caf\xe9 &#" + b"9" * 5000 + b"; end"
    raw_df = spark.createDataFrame(
        [(1, "//a", markup)], "page_id long, url string, html binary"
    )
    assert extract_main_text(raw_df).first().text == "caf\ufffd \ufffd end"


def test_empty_input(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
