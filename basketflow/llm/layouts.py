"""Labelled web pages to train on, made from plain documents.

Where no one has labelled pages, the text of some documents is laid out in the ways
common on the web, with menus, notices, adverts, forms and comments around and inside
the article, and labelled on the way.
"""

from __future__ import annotations

from html import escape
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import sample_by_hash

#: Tags and class or id names of what isn't main text, by what it holds.
AROUND = {
    "links": ["nav", "div menu", "div navbar", "ul nav-links", "div breadcrumbs", "div id=navigation", "div related-posts", "div tags",
              "div share-buttons", "div social", "div pagination", "aside", "div toc"],
    "line": ["header", "div header", "div masthead", "div id=header", "footer", "div footer", "div id=footer", "div copyright", "div legal",
             "div cookie-notice", "div cookie-banner", "div notice", "div alert", "div consent", "div gdpr", "div popup", "div modal", "div banner",
             "div ad", "div ads", "div advert", "div advertisement", "div sponsored", "div promo", "div byline", "div role=banner",
             "div role=contentinfo", "section newsletter", "div subscribe", "div disclaimer", "div site-notice"],
    "prose": ["aside", "aside sidebar", "div sidebar", "div id=sidebar", "div widget", "section related", "section comments", "div comments",
              "div id=comments", "div comment-list", "ol commentlist", "div comment", "div reader-comments", "div replies", "div responses",
              "div id=disqus", "div ad", "div sponsored", "footer", "div cookie-notice", "div notice", "div promo"],
    "form": ["form", "form search", "div login", "div search-form", "form newsletter", "form comment-form", "div contact-form"],
}
ARTICLE = ["article", "article", "main", "main article", "div article", "div content", "div id=content", "div main-content", "div post",
           "div post-content", "div entry-content", "div article-body", "div story", "section content", "div text", "div id=main", "div", "div body"]
#: Classes of an article or whole page that name something else than what it holds.
SAYING = ["ad-free", "no-ads", "no-sidebar", "has-sidebar", "sidebar-left", "with-comments", "comments-open", "comments-closed", "has-header",
          "no-header", "header-fixed", "footer-dark", "no-footer", "menu-open", "nav-closed", "cookie-accepted", "banner-hidden", "social-enabled"]


def opened(name: str, label: str) -> tuple[str, str]:
    tag, *words = name.split()
    if not words:
        given = ""
    elif "=" in words[0]:
        given = ' {}="{}"'.format(*words[0].split("="))
    else:
        given = f' class="{" ".join(words)}"'
    return f'<{tag}{given} data-main="{label}">', f"</{tag}>"


def lay_out(text: str, other: str, seed: int) -> str:
    """A labelled page whose main text is ``text``; ``other`` fills what is around it."""
    rng, words = Random(seed), other.split() or ["none"]

    def some(low: int, high: int) -> str:
        at = rng.randrange(len(words))
        return escape(" ".join(words[at : at + rng.randint(low, high)]))

    def around(kinds: list[str]) -> str:
        kind = rng.choice(kinds)
        start, end = opened(rng.choice(AROUND[kind]), "no")
        if kind == "links":
            inner = "".join(f'<li><a href="/{i}">{some(1, 4)}</a></li>' for i in range(rng.randint(2, 8)))
            return f"{start}<ul>{inner}</ul>{end}"
        if kind == "form":
            parts = [f"<label>{some(1, 4)}</label><input name=q>", f"<button>{some(1, 2)}</button>", *(f"<p>{some(2, 40)}</p>" for _ in range(rng.randint(0, 3)))]
            return start + "".join(rng.sample(parts, rng.randint(1, len(parts)))) + end
        if kind == "line":
            line = rng.choice(["{}", "{}", "&copy; {}", "<p>{}</p>", "<h1>{}</h1>", "<h2>{}</h2>", '<h1><a href="/">{}</a></h1>'])
            return start + line.format(some(1, 25)) + (f"<p>{some(2, 12)}</p>" if rng.random() < 0.2 else "") + end
        inner = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"]).format(some(3, 60)) for _ in range(rng.randint(1, 5)))
        return start + inner + end

    lines = [escape(line) for line in text.split("\n") if line.strip()]
    article = rng.choice(ARTICLE)
    start, end = opened(article + (f" {rng.choice(SAYING)}" if "=" not in article and rng.random() < 0.3 else ""), "yes")
    page = f'<html><body class="{rng.choice(SAYING)}">' if rng.random() < 0.3 else "<html><body>"
    body = [f"<h1>{some(3, 12)}</h1>"] if rng.random() < 0.8 else []
    for line in lines:
        body.append(rng.choice(["<p>{}</p>"] * 8 + ["<p>{}", "<p><b>{}</b><br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>",
                                "<div>{}</div>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>"]).format(line))
        if rng.random() < 0.12:
            body.append(around(["line", "links", "form", "form", "prose"]))
    before = [around(["links", "line", "line", "form"]) for _ in range(rng.randint(0, 5))]
    after = [around(["links", "line", "form", "prose", "prose"]) for _ in range(rng.randint(0, 5))]
    return page + "".join(before) + start + "".join(body) + end + "".join(after) + "</body></html>"


def labelled_pages(docs: DataFrame, size: int = 600) -> DataFrame:
    """Labelled pages (html) made from about ``size`` rows of ``docs`` (doc_id, text) of moderate length."""
    rows = sample_by_hash(docs.where(F.length("text").between(20, 6000)), "doc_id", size).select("text").collect()
    made = [(lay_out(row["text"], rows[i - 1]["text"], i),) for i, row in enumerate(rows)]
    return docs.sparkSession.createDataFrame(made, "html string")
