import re
from itertools import product
from random import Random

import pytest

from basketflow.llm import layouts, pages

#: Made-up pages in two layouts, labelled.
LABELLED = [
    f'<body><nav><ul><li><a href="/">Home {i}</a></li></ul></nav><{tag} data-main="yes"><h1>Title {i}</h1>{"<p>Some words of text.</p>" * (i % 5 + 1)}'
    f'<div class="ad" data-main="no">Buy now</div><p>The end.</p></{tag.split()[0]}><div class="comments"><p>I liked it a lot.</p></div><footer>&copy; me</footer></body>'
    for i in range(40) for tag in ("article", 'div class="content"')
]


def test_leaf_blocks_read_broken_markup():
    html = ('<p>a <b>b<p>c&amp;d<br>e <!-- x > y --><script>var t="</p>";</script>f<ul><li>g<li>h</ul>'
            "<a title='>'>i</a>j<td>k</td></unknown>l<p attr=\"open>m</p> n < o <img src=x")
    assert [b.text for b in pages.leaf_blocks(html)] == ["a b", "c&d e f", "g", "h", "ij", "k", "l", "m", "n < o"]


def test_main_text_of_unseen_pages():
    model = pages.train(LABELLED)
    html = '<nav><a href="/">Start</a></nav><article><h1>New</h1><p>First   part.<p>Second part.</article><div class="comments"><p>Nice words of text.</p></div>'
    assert model.extract(html) == "New First part. Second part."
    assert model.extract("") == pages.train([]).extract("<p>x") == ""


def test_odd_rows(spark):
    rows = [(1, None, None), (None, "u", ""), (3, "u", "<article><p>" + "word " * 50_000), (3, "u", "<<<>>>&#0;&bogus;"), (4, "", "plain")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    labelled = spark.createDataFrame([(h,) for h in LABELLED], "html string")
    found = pages.extract_text(table, labelled).collect()
    assert len(found) == 5 and all(r["text"] is not None and r["n_chars"] == len(r["text"]) for r in found)
    assert pages.extract_text(table.where("false"), labelled).count() == 0


@pytest.fixture(scope="module")
def laid_out():
    """Labelled pages of made-up words."""
    rng = Random(3)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(400)]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(3, 60))) for _ in range(rng.randint(1, 9))) for _ in range(500)]
    return [layouts.lay_out(text, texts[i - 1], i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def model(laid_out):
    return pages.train(laid_out[:400])


ARTICLE = "<h1>A new bridge</h1><p>The bridge was opened on Monday after two years of work.</p>{}<p>It carries two lanes.</p>"


@pytest.mark.parametrize("html", [
    f"<header><h1>The Daily News</h1></header><article>{ARTICLE.format('')}</article>",
    "<article>" + ARTICLE.format("<form><p>Sign up and get the news each morning.</p><input><button>Go</button></form>") + "</article>",
    f'<nav><a href="/">Home</a></nav><article class="ad-free">{ARTICLE.format("")}</article><footer>Contact</footer>',
    f'<body class="no-sidebar"><main>{ARTICLE.format("")}</main><div class="sidebar"><p>Other things that we wrote</p></div>',
])
def test_ordinary_pages(model, html):
    """A page header with a heading, a form inside the article, and classes that name what is not there."""
    assert model.extract(html) == "A new bridge The bridge was opened on Monday after two years of work. It carries two lanes."


def test_layouts_held_out_of_training(model, laid_out):
    right = sum(model.extract(re.sub(' data-main="[a-z]+"', "", html)) == " ".join(b.text for b in pages.leaf_blocks(html) if b.main)
                for html in laid_out[400:])
    assert right >= 90


def test_decoding_equals_trying_all_labelings(model, laid_out):
    tried = 0
    for html in laid_out:
        blocks = pages.leaf_blocks(html)
        if not 1 < len(blocks) < 10:
            continue
        own = [sum(model.weights.get(f, 0.0) for f in b.features) for b in blocks]
        best = max(product((0, 1), repeat=len(blocks)), key=lambda labels: sum(o for o, y in zip(own, labels, strict=True) if y)
                   + sum(model.steps[pair] for pair in zip(labels, labels[1:], strict=False)))
        assert model.extract(html) == " ".join(b.text for b, y in zip(blocks, best, strict=True) if y)
        tried += 1
    assert tried > 20


def test_lists_and_tables_keep_open_items_apart():
    html = "<ul><li>a<ul><li>b<li>c</ul>d<li class=x>e</ul><p>f<p>g<table><tr><td>h<td>i<tr><td><p>j<table><tr><td>k</table>l</table>m"
    assert [b.text for b in pages.leaf_blocks(html)] == list("abcdefghijklm")
    assert ["<li>" in b.features for b in pages.leaf_blocks(html)] == [True] * 5 + [False] * 8


def test_job_finds_text_on_every_page(spark, tmp_path):
    spark.createDataFrame([(i, "u", html) for i, html in enumerate(LABELLED)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    docs = [(i, f"Some words of text number {i}.\nAnd a second line of it.") for i in range(200)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert pages.extract_text_job(spark, str(tmp_path)).where("n_chars > 0").count() == len(LABELLED)
