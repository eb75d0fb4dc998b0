"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text with no block-level tag inside. Each
block is described by the elements it stands in (tags, and their classes, ids and
roles, whole and word by word) and by its text (length, links, a leading copyright sign). The model gives every
block a score for being main text, and one for each step between neighbours, as
articles and menus come in runs. It is trained on labelled pages; Viterbi decoding
finds the best labels of a page as a whole.

In a labelled page the attribute ``data-main`` says what is main text: "yes" on an
element holds for all in it, up to an element that says "no". The model never sees
this attribute.

Broken markup is read as browsers do, as far as text is concerned. A null or empty
page has no text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html import unescape
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.layouts import labelled_pages
from basketflow.llm.tables import read_table, sample_by_hash
from basketflow.llm.words import of_each

LABEL = "data-main"
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not shown as text.
HIDDEN = set("script style noscript template title textarea svg iframe object select".split())
#: An element that may be left open, and what ends it besides its parent's end.
IMPLIED = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^'">])*+(?=>)|[^>]*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(?i)\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


class Block(NamedTuple):
    """A leaf block: its text, its features, and whether it is labelled as main text."""

    text: str
    features: list[str]
    main: bool


class Element(NamedTuple):
    """An open element: its tag and features, whether it is labelled as main text, and the block-level tag nearest to its text."""

    tag: str
    features: list[str]
    main: bool
    block: str


class OpenElements(list[Element]):
    """The elements around a place in the page, outermost first.

    Where each tag stands, and how many elements have each feature, is kept up to date, so
    deeply nested pages take no longer.
    """

    def __init__(self) -> None:
        self.places: dict[str, list[int]] = {}
        self.features: Counter[str] = Counter()

    def start(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self))
        self.features.update(element.features)
        self.append(element)

    def end(self, tag: str) -> None:
        """Closes the innermost element with this tag, if any, and all in it."""
        if not self.places.get(tag):
            return
        for _ in range(len(self) - self.places[tag][-1]):
            closed = self.pop()
            self.places[closed.tag].pop()
            for feature in closed.features:
                self.features[feature] -= 1
                if not self.features[feature]:
                    del self.features[feature]

    def ends_at_sibling(self, tag: str) -> bool:
        """Whether an element with this tag is open, and no table or list has been opened in it."""
        at = self.places.get(tag)
        return bool(at) and not any(self.places.get(t, [])[-1:] > at[:1] for t in ("table", "ul", "ol", "dl") if t != tag)


def leaf_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The leaf blocks of a page, in order, without empty ones.

    Only ``known`` features of the elements around them are kept, if given.
    """
    blocks: list[Block] = []
    open_elements = OpenElements()
    parts: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, _features(text, linked, open_elements), bool(open_elements) and open_elements[-1].main))
        parts.clear()
        linked = 0

    at = 0
    while at < len(html):
        found = TAG.search(html, at)
        text = html[at : found.start() if found else len(html)]
        parts.append(text)
        if any(e.tag == "a" for e in open_elements[-3:]):
            linked += len(text)
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in HIDDEN and not closing:
            over = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = over.end() if over else len(html)
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if closing:
            open_elements.end(tag)
            continue
        for left_open, by in IMPLIED.items():
            if (tag in by if by else tag not in INLINE) and open_elements.ends_at_sibling(left_open):
                open_elements.end(left_open)
        if tag not in VOID:
            given = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
            parent = open_elements[-1] if open_elements else Element("", [], False, "")
            main = given.pop(LABEL, "yes" if parent.main else "no") == "yes"
            names = " ".join(given.values())
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
            features = [f"<{tag}>", *(f".{name}" for name in names.lower().split()), *(f"~{word}" for word in words)]
            open_elements.start(Element(tag, [f for f in features if known is None or f in known], main, parent.block if tag in INLINE else tag))
    close_block()
    return blocks


def _features(text: str, linked: int, elements: OpenElements) -> list[str]:
    words = text.count(" ") + 1
    last = elements[-1].block if elements else ""
    return [*sorted(elements.features), f"in {last}", f"words {min(words.bit_length(), 6)}", f"links {min(4, 4 * linked // max(len(text), 1))}",
            f"copyright {text[0] == chr(169)}", "any"]


class Model(NamedTuple):
    """Weights for main text: of features, and of a label after another, [before, after]."""

    weights: dict[str, float]
    steps: np.ndarray

    def extract(self, html: str) -> str:
        """The main text of a page: its blocks, joined by one space."""
        blocks = leaf_blocks(html, self.weights)
        best, back = np.zeros(2), []
        for block in blocks:
            ways = best[:, None] + (self.steps if back else np.zeros((2, 2)))
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + [0, sum(self.weights.get(f, 0.0) for f in block.features)]
        label, kept = int(best.argmax()), []
        for block, way in zip(reversed(blocks), reversed(back), strict=True):
            if label:
                kept.append(block.text)
            label = int(way[label])
        return " ".join(reversed(kept))


def train(pages: list[str], rounds: int = 200, rate: float = 0.1, decay: float = 3e-4) -> Model:
    """Fits the model to labelled pages by maximum likelihood (forward-backward, Adam)."""
    chains = [blocks for page in pages if (blocks := leaf_blocks(page))]
    if not chains:
        return Model({}, np.zeros((2, 2)))
    number = {f: i for i, f in enumerate(sorted({f for blocks in chains for b in blocks for f in b.features}))}
    n, longest = len(chains), max(map(len, chains))
    place, feature = np.array([(i * longest + t, number[f]) for i, blocks in enumerate(chains)
                               for t, b in enumerate(blocks) for f in b.features]).T
    real = np.arange(longest) < np.array([len(blocks) for blocks in chains])[:, None]
    main = np.zeros((n, longest), int)
    main[real] = [b.main for blocks in chains for b in blocks]
    follows = real[:, 1:]
    seen = np.array([[(follows & (main[:, :-1] == a) & (main[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])

    theta = np.zeros(len(number) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        steps = theta[-4:].reshape(2, 2)
        score = np.zeros((n, longest, 2))
        score[..., 1] = np.bincount(place, theta[feature], n * longest).reshape(n, longest)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            came = np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
            ahead[:, t] = np.where(real[:, t, None], score[:, t] + came, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = score[:, t + 1] + behind[:, t + 1]
            goes = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
            behind[:, t] = np.where(real[:, t + 1, None], goes, 0)
        total = np.logaddexp(ahead[:, -1, :1], ahead[:, -1, 1:])
        chance = np.where(real, np.exp(ahead[..., 1] + behind[..., 1] - total), 0)
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None] - total[..., None, None])
        gradient = np.append(np.bincount(feature, (main - chance).ravel()[place], len(number)),
                             (seen - (pairs * follows[..., None, None]).sum(axis=(0, 1))).ravel()) / n - decay * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta += rate * mean / (1 - 0.9**k) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return Model(dict(zip(number, theta[:-4].tolist(), strict=True)), theta[-4:].reshape(2, 2))


def extract_text(pages: DataFrame, labelled: DataFrame, sample: int = 600) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    The model is trained on about ``sample`` rows of ``labelled`` (html). Returns
    page_id, url, text and n_chars.
    """
    model = train(sorted(row["html"] for row in sample_by_hash(labelled.where("html IS NOT NULL"), "html", sample).collect()))
    text = of_each(F.col("html"), lambda html: (model.extract(html.decode("utf-8", "replace")),), "text string")
    return pages.select("page_id", "url", text["text"].alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def extract_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of the pages, by a model trained on documents laid out as labelled pages."""
    return extract_text(read_table(spark, tables, "pages"), labelled_pages(read_table(spark, tables, "documents")))
