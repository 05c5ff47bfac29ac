"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import random
import re

from routewarden.llm import queries
from routewarden.llm.html_extraction import extract_main_text
from routewarden.session import create_local_df
from tests.llm.corpora import to_multiset, with_clashing_columns

PAGES_DDL = "page_id bigint, url string, html string"


def random_sentence(rng: random.Random) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12))


def extract_page_texts(spark, rows: list[tuple]) -> list[str]:
    pages = with_clashing_columns(create_local_df(spark, rows, PAGES_DDL))
    result = sorted(
        extract_main_text(pages).collect(), key=lambda page: page.page_id or 0
    )
    assert all(page.n_chars == len(page.text) for page in result)
    return [page.text for page in result]


def test_detecting_unmarked_boilerplate_requires_multiple_pages_per_site(
    spark, no_broadcast
):
    rng = random.Random(0)

    def render_page(day: int, title: str, body: str) -> str:
        return (
            f"<div class='a'>The Daily Example, all the news</div>"
            f"<div id='story-{day}'><h1>{title}</h1><p>{body}</p><p>Thanks for reading.</p>"
            f"<div class='b'>Pass this on to a friend</div></div>Printed on {day} May"
        )

    stories = [(random_sentence(rng), random_sentence(rng)) for _ in range(12)]
    stories += [stories[0]] * 30
    rows = [
        (i, f"https://User@News.example.com:80/{i}", render_page(min(i, 12), *story))
        for i, story in enumerate(stories)
    ]
    *site_texts, single_page_text = extract_page_texts(
        spark, [*rows, (99, "http://other.example.org", rows[0][2])]
    )
    assert site_texts == [
        f"{title} {body} Thanks for reading." for title, body in stories
    ]
    assert (
        single_page_text.startswith("The Daily Example")
        and site_texts[0] in single_page_text
    )


def test_removes_site_boilerplate_inside_article_element(spark):
    rng = random.Random(1)

    def render_page(
        title: str, first: str, second: str, quote: str, teaser: str
    ) -> str:
        return (
            f"<main><div class='a'>You are reading the free edition</div><article>"
            f"<div class='b'><h1><a href=self>{title}</a></h1></div>"
            f"<div class='c'>{first} {second}</div><div class='d'>{quote}</div>"
            f"<div class='e'><p class='f'>Support us with a gift</p></div>"
            f"<div class='g'><table><tr><td>Total<td>12</table></div><div class='c'>The end</div>"
            f"</article><div class='h'><a href=next>{teaser}</a></div></main>"
        )

    stories = [[random_sentence(rng) for _ in range(5)] for _ in range(8)]
    rows = [
        (i, f"http://site.example/{i}", render_page(*story))
        for i, story in enumerate(stories)
    ]
    assert extract_page_texts(spark, rows) == [
        f"{' '.join(story[:4])} Total 12 The end" for story in stories
    ]


def test_article_served_at_multiple_urls_keeps_its_body(spark):
    template = (
        "<div class=ad>Offer {}</div><article><div>The same story</div></article>"
    )
    rows = [
        (i, f"http://site.example/{i}", template.format(ad))
        for i, ad in enumerate("abcde")
    ]
    assert extract_page_texts(spark, rows) == ["The same story"] * 5


def test_single_page_sites_use_markup_heuristics(spark):
    cases = {
        "<header>Site</header><nav>Menu</nav><div class='cookieNotice'>Accept</div><main><article>"
        "<header><h1>Title</h1></header><p>One <a href=x>link</a>.<aside>Also</aside>"
        "<form>Mail <input></form><ul><li>a<li><a href=y>b</a></ul>"
        "<section id=comments><article>First!</article></section></article></main>"
        "<div class=unknown>Extra</div><footer>End</footer>": "Title One link. a b",
        "<title>T</title><style>p{}</style><script>x='</p>'</script><!-- no --><p>a&amp;b &lt;i&gt;"
        "\n\t c&#233;<b>d</b>e<br>f<span hidden>g<span>h</span>i</span>": "a&b <i> céde f",
        "<div><a href=1>Home</a> <a href=2>About</a></div><div class='has-sidebar'>Text": "Text",
        "<table><tr><td>a<td>b<tr><td>c</table></p></div><![odd]>d": "a b c d",
        "<form>Search<article>Wrapped<div class=ad>Buy</div></article></form>": "Wrapped",
        "<nav>Only a menu</nav>": "",
    }
    rows = [(i, f"http://host{i}.example", page) for i, page in enumerate(cases)]
    assert extract_page_texts(spark, rows) == list(cases.values())


def test_edge_case_rows(spark):
    long_text = " ".join(["word"] * 300_000)
    rows = [
        (None, "http://a.example", "no ID"),
        *[(1, None, None), (2, "", ""), (3, "not a URL", "plain 😀")],
        *[(4, "http://b.example", "<div>copy</div>")] * 4,
        (5, "http://c.example", "<div>" * 3000 + long_text),
    ]
    assert extract_page_texts(spark, rows) == [
        "no ID",
        "",
        "",
        "plain 😀",
        *["copy"] * 4,
        long_text,
    ]


def test_empty_input(spark):
    assert extract_page_texts(spark, []) == []


def test_query_extracts_articles_from_sample_pages(spark, data_dir):
    def extract_article_text(page_html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = queries.read_table(spark, data_dir, "pages").collect()
    expected = [
        (page.page_id, page.url, extract_article_text(page.html)) for page in pages
    ]
    assert to_multiset(
        queries.main_text(spark, data_dir).drop("n_chars")
    ) == to_multiset(expected)
