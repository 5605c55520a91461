"""The main text of web pages; all pages are made up."""

import pytest

from indicata.llm.html_text import main_text, text_blocks

STORY = "The boats went down the river in the morning and came back before the night."
ARTICLE = f"<article><h1>Boats</h1><p>{STORY}</p></article>"


def text(page):
    return " ".join(block for block, _ in text_blocks(f"<html><head><title>x</title></head><body>{page}</body></html>"))


@pytest.mark.parametrize(
    "page",
    [
        f"<form id=aspnetForm>{ARTICLE}</form>",
        f"<form><nav>Home News</nav><h1>Boats</h1><p>{STORY}</p><button>Send</button></form>",
        f"<div class='elementor-element elementor-widget'>{ARTICLE}</div>",
        f"<div class='content-sidebar-wrap'><main>{ARTICLE}</main><aside>More news</aside></div>",
        f"<div class='widget'><form>{ARTICLE}<div class='ad'>Buy now</div></form></div>",
        f"<article><div class='entry-header'><h1>Boats</h1></div><p>{STORY}</p></article>",
    ],
)
def test_wrappers_of_the_article_stay(page):
    assert text(page) == f"Boats {STORY}"


@pytest.mark.parametrize(
    "part",
    [
        "<div class='ad'>Buy now</div>",
        "<div class='box cookie-banner'>We use cookies</div>",
        "<div class='site-footer'>Imprint</div>",
        "<form>Your name</form>",
        f"<div id='comments'><article>{STORY * 3}</article></div>",
        f"<article class='comment'>{STORY * 3}</article>",
        f"<aside><article>{STORY}</article></aside>",
        "<span class=share>Share this</span>",
        *[
            f"<div class='{name}'>Other words</div>"
            for name in (
                "main-menu", "page-footer", "sidebar-left", "cookie-notice-bar", "ad-slot", "comment-list", "comments-section"
            )
        ],
    ],
)
def test_other_parts_go(part):
    assert text(ARTICLE + part) == text(part + ARTICLE) == f"Boats {STORY}"


@pytest.mark.parametrize(
    "before", ["<svg-icon></svg-icon>", "<title-card>Boats</title-card>", "<style-guide/>", "<script>a</script>", "<svg/ x>a</svg>"]
)
def test_text_after_tags_with_similar_names_stays(before):
    assert text(f"{before}<p>{STORY}</p>").endswith(STORY)


def test_only_the_named_attributes_tell_what_a_part_is():
    page = f"<article><p data-id='menu' title='class=ad'>{STORY}</p></article><p data-class='footer'>The end</p>"
    assert text(page) == f"{STORY} The end"


def unmarked(n, words="own words of page"):
    own = " ".join(f"{words} {n} {k}." for k in range(12))
    return f"<p>All our readers can write to the editors at any time of day.</p><p>{own}</p><p>Short note</p>", f"{own} Short note"


def extracted(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    return {r.row.page_id: r.text for r in main_text(pages.repartition(3), ["page_id"]).collect()}


def test_long_runs_that_pages_of_a_host_share_go(spark):
    pages = [unmarked(n) for n in range(4)]
    rows = [(n, f"https://a.example/{n}", page, "clash") for n, (page, _) in enumerate(pages)]
    other = (9, "https://b.example/", pages[0][0], None)
    got = extracted(spark, [*rows, other])
    assert {n: got[n] for n in range(4)} == {n: own for n, (_, own) in enumerate(pages)}
    assert got[9].startswith("All our readers")


def test_an_article_published_several_times_stays(spark):
    story = f"<p>{STORY * 3}</p>"
    rows = [(n, "https://a.example/", story, None) for n in range(4)]
    rows += [(n, "https://a.example/", f"{story}<p>Printed on day {n}</p>", None) for n in range(4, 9)]
    assert all(text.startswith(STORY) for text in extracted(spark, rows).values())


def test_odd_pages(spark):
    long = " ".join(f"word{k}" for k in range(200_000))
    rows = [(1, None, None, None), (2, "x", "", None), (3, None, f"<p>{long}", "a"), (3, None, "a &lt;b&gt;  &amp;\n c", None)]
    got = extracted(spark, rows[:3])
    assert got == {1: "", 2: "", 3: long}
    assert extracted(spark, rows[3:]) == {3: "a <b> & c"}
    assert extracted(spark, []) == {}
