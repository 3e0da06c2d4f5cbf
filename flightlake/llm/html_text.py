"""Main text of web pages, by boosted trees over the nodes of their markup.

Every block element is a node, described by the density of text in its subtree,
the words in its tag and attributes, its depth and how it compares with its
siblings.  Trees give each node the chance that it holds some of the article.
The nodes to keep are then chosen together: a node can be kept only if its
parent is, and the choice with the highest joint likelihood wins.

Pages come without answers, so the trees learn from pages of generated layouts
in which the article is known.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.boosting import Forest, boost
from flightlake.llm.common import limit_batches, pieces

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is never text of the page.
UNSEEN = {"script", "style", "template", "noscript", "title", "textarea", "select", "svg", "iframe", "object", "button"}
#: Of these, the elements whose content has no markup: only their own closing tag ends them.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in ("script", "style", "title", "textarea", "iframe")}
#: Of these, the elements that hold no blocks: a block ends them where their own closing tag is missing.
INLINE = {"button", "select"}
BLOCKS = set("html body div p article main section nav header footer aside form ul ol li dl dt dd table thead tbody tfoot tr td th h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption address details summary fieldset hr".split())
EMPTY = {"hr"}
#: A start tag that ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in tags and attributes that tell what an element is for.
PURPOSES = {
    "article": "article main content post entry story body text blog page",
    "menu": "nav navigation menu navbar breadcrumb breadcrumbs toc tabs pagination pager",
    "header": "header masthead banner branding logo topbar",
    "footer": "footer copyright legal bottom colophon",
    "aside": "aside sidebar widget related recommended trending popular rail complementary",
    "notice": "cookie consent notice alert popup modal newsletter subscribe gdpr overlay paywall signup",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner",
    "form": "form search login contact fieldset input",
    "comments": "comment comments reply replies discussion disqus respond reactions",
    "share": "share social follow tags meta byline",
}
PURPOSE = {word: i for i, words in reversed(list(enumerate(PURPOSES.values()))) for word in words.split()}
KINDS = [{"p"}, {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol"}, {"td", "th", "tr", "table"}, {"blockquote", "pre"}, {"html", "body"}]


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    purposes: set[int]
    parts: list[tuple[str, bool]] = field(default_factory=list)
    after: int = 0


def purposes(tag: str, attributes: str) -> set[int]:
    """Places in PURPOSES that the tag's name and its attributes' words speak for."""
    words = [tag]
    if attributes and not attributes.isspace():
        for value in ATTRIBUTE.findall(attributes):
            words += [w.lower() for w in TOKEN.findall(value)]
    return {PURPOSE[w] for w in words if w in PURPOSE}


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block nodes of a page in document order, and its text blocks, each with the node it lies in."""
    nodes, blocks, text = [Node("html", -1, 0, set())], [], []
    top, at, links, skipped = 0, 0, 0, ""
    unclosed: set[str] = set()

    def close_block() -> None:
        joined = " ".join(html.unescape("".join(t for t, _ in text)).split()) if text else ""
        if joined:
            nodes[top].parts.append((joined, sum(len(t) for t, linked in text if linked) * 2 > sum(len(t) for t, _ in text)))
            blocks.append((top, joined))
        text.clear()

    while match := TAG.search(page, at):
        if match.start() > at and not skipped:
            text.append((page[at : match.start()], links > 0))
        at = match.end()
        tag = (match[2] or "").lower()
        if tag in RAW and not match[1] and not match[3].endswith("/"):
            end = RAW[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if skipped:
            if match[1] and tag == skipped:
                skipped = ""
            if not (skipped in INLINE and tag in BLOCKS):
                continue
            skipped = ""
        if not tag:
            continue
        if tag in UNSEEN:
            if not match[1] and not match[3].endswith("/") and tag not in unclosed:
                # An element that nothing closes hides no more than its own tag.
                if tag in INLINE or re.compile(f"</{tag}[\\s/>]", re.I).search(page, at):
                    skipped = tag
                else:
                    unclosed.add(tag)
        elif tag == "a":
            links = 0 if match[1] else 1
        elif tag == "br":
            text.append((" ", False))
        elif tag in BLOCKS:
            close_block()
            open_ = top
            if match[1]:
                while open_ > 0 and nodes[open_].tag != tag:
                    open_ = nodes[open_].parent
                if open_ > 0:
                    top = nodes[open_].parent
                continue
            if nodes[top].tag in ENDS.get(tag, ()) or nodes[top].tag == "p":
                top = nodes[top].parent
                if nodes[top].tag in ENDS.get(tag, ()):
                    top = nodes[top].parent
            nodes.append(Node(tag, top, nodes[top].depth + 1, purposes(tag, match[3])))
            if tag not in EMPTY:
                top = len(nodes) - 1
    if not skipped:
        text.append((page[at:], links > 0))
    close_block()
    return nodes, blocks


def describe(nodes: list[Node]) -> np.ndarray:
    """Features of the nodes of one page."""
    n = len(nodes)
    own, linked, stops, pieces_ = (np.zeros(n) for _ in range(4))
    for i, node in enumerate(nodes):
        for text, link in node.parts:
            own[i] += len(text)
            linked[i] += len(text) * link
            stops[i] += text.count(".") + text.count(",")
            pieces_[i] += 1
    text, links, marks, parts, size, children = own.copy(), linked.copy(), stops.copy(), pieces_.copy(), np.ones(n), np.zeros(n)
    place = np.zeros(n)
    parent = np.array([node.parent for node in nodes])
    for i in range(1, n):
        place[i] = children[parent[i]]
        children[parent[i]] += 1
    for i in range(n - 1, 0, -1):
        for total in (text, links, marks, parts, size):
            total[parent[i]] += total[i]
    up = np.maximum(parent, 0)
    siblings = np.maximum(children[up] - 1, 0)
    beside = np.where(siblings > 0, (text[up] - own[up] - text) / np.maximum(siblings, 1), 0)
    named = np.zeros((n, len(PURPOSES)))
    for i, node in enumerate(nodes):
        if i:
            named[i] = named[node.parent] * 0.5  # what an ancestor is for still counts, less with distance
        for p in node.purposes:
            named[i, p] = 1
    columns = [
        np.log1p(text), np.log1p(own), links / np.maximum(text, 1), marks / np.maximum(text, 1) * 100, text / np.maximum(parts, 1), text / size,
        text / max(text[0], 1), [node.depth for node in nodes], children, place, siblings, np.log1p(beside), text / np.maximum(text[up], 1),
        *[[node.tag in kind for node in nodes] for kind in KINDS],
    ]
    return np.column_stack([np.array(c, float) for c in columns] + [named]).astype(np.float32)


def decode(nodes: list[Node], chances: np.ndarray) -> np.ndarray:
    """Which nodes to keep: the likeliest choice in which every kept node's parent is kept."""
    chances = np.clip(chances, 1e-4, 1 - 1e-4)
    drop, keep = np.log(1 - chances), np.log(chances)
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    kept = keep > drop
    for i in range(1, len(nodes)):
        kept[i] &= kept[nodes[i].parent]
    return kept


#: Stands at the start of the article's texts in generated pages; a private character that no page uses.
MARK = "\ue000"


def generated_page(rng: np.random.Generator) -> str:
    """A page of a random layout, whose article texts begin with MARK."""
    chance = lambda p: rng.random() < p
    pick = lambda items: items[int(rng.integers(len(items)))]
    words = lambda n: " ".join("x" * int(k) for k in rng.integers(1, 10, max(1, int(n))))
    sentence = lambda n: words(n) + pick([".", ".", ",", ""])
    prose = lambda: " ".join(sentence(rng.integers(3, 14)) for _ in range(int(rng.geometric(0.2))))

    def named(tag: str, purpose: str, inner: str) -> str:
        """An element that shows its purpose by its tag, by an attribute, or not at all."""
        names = PURPOSES[purpose].split()
        word = pick(names)
        attribute = "" if chance(0.15) else f' {pick(["class", "class", "id"])}="{pick(["", "site-", "js-", "c-"])}{word}{pick(["", "-wrap", "-box", " clearfix"])}"'
        return f"<{tag}{attribute}>{inner}</{tag}>"

    link = lambda: f'<a href="#">{words(rng.integers(1, 4))}</a>'
    links = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(int(rng.integers(2, 9)))) + "</ul>"
    short = lambda: pick([sentence, words])(rng.integers(1, 25))
    chrome = {
        "menu": lambda: pick([lambda: f"<nav>{links()}</nav>", lambda: named("div", "menu", links())])(),
        "header": lambda: pick([lambda: f"<header>{short()}{links()}</header>", lambda: named("div", "header", f"<div>{words(3)}</div>")])(),
        "footer": lambda: pick([lambda: f"<footer>{short()}</footer>", lambda: named("div", "footer", f"<p>{short()}</p>{links() if chance(0.5) else ''}"), lambda: f"<footer><p>{prose()}</p></footer>"])(),
        "aside": lambda: named(pick(["aside", "div"]), "aside", f"<h3>{words(2)}</h3>" + (links() if chance(0.6) else f"<p>{prose()}</p>")),
        "notice": lambda: named("div", "notice", pick([short(), f"<p>{short()}</p>", f"<p>{prose()}</p>"])),
        "advert": lambda: named(pick(["div", "div", "aside"]), "advert", pick([short(), f"<p>{short()}</p>", link(), prose()])),
        "form": lambda: f"<form>{words(3)}<label>{words(2)}</label></form>",
        "comments": lambda: named(pick(["div", "section"]), "comments", f"<h3>{words(2)}</h3>" + "".join(pick([f"<div class='comment'><p>{prose()}</p></div>", f"<p>{prose()}</p>", f"<li>{prose()}</li>"]) for _ in range(int(rng.integers(1, 6))))),
        "share": lambda: named("div", "share", links() if chance(0.5) else words(4)),
    }
    body = [f"<h1>{MARK}{words(rng.integers(2, 12))}</h1>"] if chance(0.85) else []
    for _ in range(int(rng.geometric(0.12))):
        text = MARK + (prose() if chance(0.85) else sentence(rng.integers(1, 4)))
        if chance(0.15):
            text += " " + link() + " " + words(3)
        kind = rng.random()
        body.append(f"<p>{text}</p>" if kind < 0.82 else f"<h2>{MARK}{words(3)}</h2>" if kind < 0.88 else f"<ul><li>{text}</li><li>{MARK}{sentence(6)}</li></ul>" if kind < 0.94 else f"<blockquote>{text}</blockquote>" if kind < 0.97 else f"<table><tr><td>{text}</td><td>{MARK}{words(2)}</td></tr></table>")
    for name in ("advert", "share", "comments", "notice", "aside", "form"):
        if chance(0.15):
            body.insert(len(body) if name == "comments" else int(rng.integers(len(body) + 1)), chrome[name]())
    inner = "".join(body)
    inner = pick([lambda: f"<article>{inner}</article>", lambda: f"<main>{inner}</main>", lambda: named("div", "article", inner), lambda: f"<main><article>{inner}</article></main>", lambda: f"<div>{inner}</div>"])()
    before = [chrome[n]() for n in ("menu", "header", "notice", "advert", "form", "aside", "share") if chance(0.4)]
    after = [chrome[n]() for n in ("aside", "comments", "share", "advert", "menu", "notice", "footer") if chance(0.4)]
    rng.shuffle(before)
    page = "".join([*before, inner, *after])
    return f"<html><body>{f'<div>{page}</div>' if chance(0.3) else page}</body></html>"


@functools.lru_cache(maxsize=1)
def trained(pages: int = 700, seed: int = 11) -> Forest:
    """Trees fitted to the nodes of generated pages."""
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for _ in range(pages):
        nodes, blocks = parse(generated_page(rng))
        holds = np.zeros(len(nodes), bool)
        for node, text in blocks:
            while MARK in text and node >= 0 and not holds[node]:
                holds[node] = True
                node = nodes[node].parent
        rows.append(describe(nodes))
        labels.append(holds)
    return boost(np.concatenate(rows), np.concatenate(labels).astype(float))


def main_texts(pages: list[str | None], forest: Forest) -> list[str]:
    """The main text of each page."""
    parsed = [parse(p or "") for p in pages]
    chances = forest.probabilities(np.concatenate([describe(nodes) for nodes, _ in parsed])) if parsed else []
    out, at = [], 0
    for nodes, blocks in parsed:
        kept = decode(nodes, chances[at : at + len(nodes)])
        at += len(nodes)
        out.append("\n\n".join(text for node, text in blocks if kept[node]))
    return out


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: its id, url and ``text``, the article's blocks in page order with an empty line between.

    White space inside a block is one space, and character references are
    decoded.  Null and empty pages, and pages without an article, have an empty
    text.  Markup that is cut off or never closed is read as far as it goes.
    Repeated rows stay.
    """
    limit_batches(pages.sparkSession)
    forest = trained()
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, most=2 << 20):
                texts = main_texts(piece.column("text").to_pylist(), forest)
                yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string").toDF(id_column, url_column, "text")
