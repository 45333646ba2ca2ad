"""Main text of pages in layouts that the training pages do not have."""

import re
from html import unescape

import pytest

from ledgerlens.llm.html_text import extract_text, main_text, train_node_model
from ledgerlens.llm.queries import html_extraction


@pytest.fixture(scope="module")
def model(spark):
    import os

    return train_node_model(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/pages.parquet"))


PARAGRAPHS = [
    "The river rose for three days, and on the fourth the bridge at the mill was closed to carts &amp; riders.",
    "Nobody in the village had seen water like it; the oldest man said so, and he had said little else for years.",
    "When it fell again, the fields were grey, the cellar steps were gone, and the bell still rang at six.",
]
# Made-up pages: the same article in different layouts.
LAYOUTS = {
    "semantic": "<header><a href=/>Home</a></header><nav><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></nav><main><article><h1>Flood</h1>%s</article></main><aside><h3>More</h3><p>Ten tips for your cellar that you should read today.</p></aside><footer>&copy; The Paper</footer>",
    "classes": '<div class="topbar">Menu</div><div class="cookie-notice"><p>We use cookies to make this site better for you.</p><button>OK</button></div><div id="wrap"><div class="post-content"><h1>Flood</h1>%s</div><div class="sidebar"><p>Most read stories of the week in your region.</p></div></div><div class="comments"><div class="comment"><p>I was there, and it was worse than you write, believe me.</p></div></div><div class="footer">Imprint</div>',
    "broken": "<nav><a href=/x>x</a></nav><div class=ad>Buy boots now, they are cheap and dry.</div><article><h1>Flood</h1>%s<form><label>Mail</label><input></form></article><footer>legal",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(model, layout):
    article = "".join(f"<p>{p}\n" for p in PARAGRAPHS)
    html = f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>'<p>'</script></head><body>{LAYOUTS[layout] % article}</body></html>"
    assert main_text(html, model) == "\n".join(["Flood", *map(unescape, PARAGRAPHS)])


@pytest.mark.parametrize("start", ["<body>", "", "<div>", "<a href=/>Home</a>"])
def test_head_without_an_end_tag(model, start):
    article = "".join(f"<p>{p}" for p in PARAGRAPHS)
    html = f"<!DOCTYPE html><html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>{start}<article><h1>Flood</h1>{article}</article>"
    assert main_text(html, model) == "\n".join(["Flood", *map(unescape, PARAGRAPHS)])


LIST = "<ul><li>Two pumps from the town</li><li>Forty bags of sand</li><li>One boat</li></ul>"
TABLE = "<table><tr><th>Day</th><th>Height</th></tr><tr><td>Monday</td><td>Two metres</td></tr></table>"
THREE = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
# Made-up articles with parts that boilerplate has too.
PARTS = {
    "list": f"<article><h1>Flood</h1>{THREE}{LIST}</article>",
    "long with list": f"<article><h1>Flood</h1>{THREE * 4}{LIST}{THREE}</article>",
    "table": f"<article><h1>Flood</h1>{THREE}{TABLE}</article>",
    "section": f"<article><h1>Flood</h1><section><h2>The mill</h2>{THREE}</section></article>",
    "header": f"<article><header><h1>Flood</h1></header>{THREE}</article>",
    "unknown class": f'<div class="xq-17"><h1>Flood</h1>{THREE}</div>',
    "no class": f"<div><h1>Flood</h1>{THREE}</div>",
}


@pytest.mark.parametrize("footer", ["", "<footer>&copy; The Paper</footer>"])
@pytest.mark.parametrize("part", PARTS)
def test_all_parts_of_an_article_stay(model, part, footer):
    html = f"<body><nav><ul><li><a href=/a>News</a></li><li><a href=/b>Sport</a></li></ul></nav>{PARTS[part]}{footer}</body>"
    blocks = re.split("</?(?:p|h1|h2|li|ul|td|th|tr|table|section|header|article|div)[^>]*>", PARTS[part])
    assert main_text(html, model) == "\n".join(unescape(x) for x in blocks if x)


def test_formulas_are_text(model):
    formula = '<math><semantics><mrow><mi>h</mi><mo>=</mo><mn>3</mn></mrow><annotation encoding="application/x-tex">h=3</annotation></semantics></math>'
    article = "".join(f"<p>{p}</p>" for p in [*PARAGRAPHS, f"The height was {formula} metres."])
    assert main_text(f"<body><article>{article}</article></body>", model).endswith("\nThe height was h=3 metres.")


def test_odd_rows(spark, model):
    rows = [(1, None), (1, None), (2, ""), (3, "plain"), (4, "<" * 2000), (5, "<div>" * 3000), (6, "</p></p><td>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "1 AS others", "2 AS text")
    got = extract_text(pages, model)
    assert got.columns == ["page_id", "others", "text"]
    assert got.count() == len(rows)
    assert [r.text for r in got.where("page_id < 3").collect()] == [""] * 3
    assert extract_text(pages.limit(0), model).collect() == []


def test_every_sample_page_gives_its_article(spark, sf_medium):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf_medium}/pages.parquet").collect()}
    got = html_extraction(spark, sf_medium).collect()
    assert len(got) == len(pages)
    wrong = []
    for row in got:
        article = re.search("(?s)<article>(.*)</article>", pages[row.page_id])[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split("</?(?:p|h1)>", article)]
        if row.text != "\n".join(filter(None, blocks)):
            wrong.append(row.page_id)
        assert row.n_chars == len(row.text)
    assert not wrong


def test_pages_that_mark_no_article(spark, sf_medium, scratch):
    article = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    # Made-up pages: one is filled by a script only, so its main element is empty.
    rows = [(1, "u", f"<body>{LAYOUTS['classes'] % article}</body>"), (2, "v", "<body><main id=app></main></body>"), (3, "w", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    spark.read.parquet(f"{sf_medium}/documents.parquet").write.parquet(f"{scratch}/some/documents.parquet")
    pages.write.parquet(f"{scratch}/some/pages.parquet")
    got = {r.page_id: r.text for r in html_extraction(spark, f"{scratch}/some").collect()}
    assert got == {1: "\n".join(["Flood", *map(unescape, PARAGRAPHS)]), 2: "", 3: ""}


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert html_extraction(spark, scratch).collect() == []
