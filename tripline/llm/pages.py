"""The main text of web pages, chosen by boosted trees over the nodes of each page."""

from __future__ import annotations

import html
import random
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag that is never closed ends at the next one, so that no part of a page is searched again and again.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>|<(script|style|template|noscript|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*+(?:>|(?=<)|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*\"|'[^']*'|[^<>\"']|[\"'])*+)(?:>|(?=<)|\Z)",
    re.S | re.I,
)
#: What may stand in a page's head. Anything else ends it, closed or not.
IN_HEAD = frozenset("head title meta link base script style template noscript".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr img br input".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes if it is still open, up to the nearest of its possible parents.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Groups of tags, and of words in class, id and role, that say what a node is for.
TAGS = (
    "article main",
    "nav menu",
    "header",
    "footer",
    "aside",
    "form fieldset select option textarea button dialog",
    "p blockquote pre",
    "h1 h2 h3 h4 h5 h6",
    "ul ol dl li dt dd",
    "table thead tbody tr td th figure figcaption",
    "div section body html center",
)
WORDS = (
    "article content post entry story main text",
    "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc",
    "header masthead banner logo top contentinfo",
    "footer copyright legal bottom",
    "sidebar aside widget related recommended popular more complementary",
    "ad ads advert advertisement adsense sponsored sponsor promo promotion promoted",
    "comment comments reply replies respond discussion disqus",
    "notice cookie cookies consent alert popup modal overlay gdpr warning message",
    "form search login signup newsletter subscribe subscription share sharing social follow",
)
#: Those groups, tags first, that usually name something around the main text.
AROUND = [1, 2, 3, 4, 5, *range(len(TAGS) + 2, len(TAGS) + 1 + len(WORDS))]
GROUP_OF_TAG = {t: i for i, group in enumerate(TAGS) for t in group.split()}
GROUP_OF_WORD = {w: i for i, group in enumerate(WORDS) for w in group.split()}
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Page:
    """The block nodes of a page in order, node 0 above all, and the runs of text in them."""

    tags: list[int] = field(default_factory=lambda: [len(TAGS)])
    words: list[int] = field(default_factory=lambda: [0])
    parents: list[int] = field(default_factory=lambda: [0])
    depths: list[int] = field(default_factory=lambda: [0])
    letters: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    marked: list[bool] = field(default_factory=lambda: [True])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def read_page(source: str | None) -> Page:
    """Parse HTML as leniently as browsers do: tags may be left open, wrongly nested or unknown."""
    page, source = Page(), source or ""
    stack: list[tuple[str, int]] = [("", 0)]
    run: list[str] = []
    links = at = 0
    in_head = False

    def end_run() -> None:
        nonlocal run
        text = " ".join(html.unescape("".join(run)).split())
        if text and not in_head:
            page.blocks.append((stack[-1][1], text))
        run = []

    def end_head() -> None:
        nonlocal in_head
        end_run()
        in_head = False
        del stack[next((i for i, (tag, _) in enumerate(stack) if tag == "head"), len(stack)) :]

    def say(text: str) -> None:
        if text:
            if stack[-1][0] == "head" and not text.isspace():
                end_head()
            run.append(text)
            size = len(text.strip())
            page.letters[stack[-1][1]] += size
            page.linked[stack[-1][1]] += size if links else 0

    for found in MARKUP.finditer(source):
        say(source[at : found.start()])
        at = found.end()
        if not found[3]:
            continue
        tag, closing = found[3].lower(), found[2]
        if in_head and tag not in IN_HEAD:
            end_head()
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                run.append(" ")
            continue
        end_run()
        if tag == "head":
            in_head = not closing
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if stack[-1][0] == "p":
            stack.pop()
        elif tag in CLOSES:
            open_tags, parents = CLOSES[tag]
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in parents:
                    break
                if stack[i][0] in open_tags:
                    del stack[i:]
                    break
        words = 0
        if found[4].strip():
            for values in ATTRIBUTE.findall(found[4]):
                for word in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", "".join(values)).lower()):
                    if word in GROUP_OF_WORD:
                        words |= 1 << GROUP_OF_WORD[word]
        parent = stack[-1][1]
        node = len(page.tags)
        page.tags.append(GROUP_OF_TAG.get(tag, len(TAGS)))
        page.words.append(words)
        page.parents.append(parent)
        page.depths.append(page.depths[parent] + 1)
        page.letters.append(0)
        page.linked.append(0)
        page.marked.append("data-wanted" in found[4])
        if tag not in EMPTY:
            stack.append((tag, node))
    say(source[at:])
    end_run()
    return page


def _steps(x: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(x + 1), 15).astype(np.uint8)


def features(page: Page) -> np.ndarray:
    """A row of small whole numbers for each node.

    What the node is called, what the nodes above it are called, its depth, how much text
    stands in it and how much of that in links, how dense its text is, and its place and
    share of text among its siblings.
    """
    n = len(page.tags)
    own, above = np.zeros((2, n, len(TAGS) + 1 + len(WORDS)), np.uint8)
    letters, linked, nodes = np.array(page.letters, float), np.array(page.linked, float), np.ones(n)
    place, siblings = np.zeros(n), np.zeros(n)
    for i in range(1, n):
        parent = page.parents[i]
        own[i, page.tags[i]] = 1
        place[i] = siblings[parent]
        siblings[parent] += 1
        above[i] = above[parent] | own[parent]
        word, group = page.words[i], len(TAGS) + 1
        while word:
            own[i, group] = word & 1
            word >>= 1
            group += 1
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        letters[parent] += letters[i]
        linked[parent] += linked[i]
        nodes[parent] += nodes[i]
    parents = np.array(page.parents)
    numbers = (
        (own | above)[:, AROUND].sum(axis=1),
        np.minimum(page.depths, 15),
        _steps(letters),
        15 * linked / np.maximum(letters, 1),
        _steps(letters / nodes),
        np.minimum(place, 15),
        np.minimum(siblings[parents], 15),
        15 * letters / np.maximum(letters[parents], 1),
    )
    return np.column_stack([own, above, *(x.astype(np.uint8) for x in numbers)])


@dataclass
class BoostedTrees:
    """Gradient-boosted trees for two classes; each level of a tree asks one question of all rows."""

    splits: list[list[tuple[int, int]]]
    leaves: list[np.ndarray]

    @classmethod
    def fitted(cls, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 5, rate: float = 0.3) -> BoostedTrees:
        """Fit to rows of whole numbers from 0 to 15 and their classes, 0 or 1."""
        model, score, bins = cls([], []), np.zeros(len(x)), 16
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = y - chance, chance * (1 - chance)
            leaf, splits = np.zeros(len(x), np.int64), []
            for _ in range(depth):
                gains = np.empty((x.shape[1], bins - 1))
                for f in range(x.shape[1]):
                    key = leaf * bins + x[:, f]
                    size = (leaf.max() + 1) * bins
                    g, h = (np.bincount(key, w, size).reshape(-1, bins).cumsum(axis=1) for w in (slope, bend))
                    g_all, h_all = g[:, -1:], h[:, -1:]
                    gains[f] = (g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1)).sum(axis=0)[:-1]
                f, cut = np.unravel_index(gains.argmax(), gains.shape)
                splits.append((int(f), int(cut)))
                leaf = 2 * leaf + (x[:, f] > cut)
            g, h = (np.bincount(leaf, w, 2**depth) for w in (slope, bend))
            model.splits.append(splits)
            model.leaves.append(rate * g / (h + 1))
            score += model.leaves[-1][leaf]
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1."""
        total = np.zeros(len(x))
        for splits, leaves in zip(self.splits, self.leaves, strict=True):
            leaf = np.zeros(len(x), np.int64)
            for f, cut in splits:
                leaf = 2 * leaf + (x[:, f] > cut)
            total += leaves[leaf]
        return total


def wanted_nodes(page: Page, odds: np.ndarray) -> list[bool]:
    """The likeliest choice of nodes in which no node is kept below one that is dropped."""
    gain = odds.tolist()
    for i in range(len(gain) - 1, 0, -1):
        gain[page.parents[i]] += max(0.0, gain[i])
    kept = [True] * len(gain)
    for i in range(1, len(gain)):
        kept[i] = kept[page.parents[i]] and gain[i] > 0
    return kept


def example_page(rng: random.Random) -> str:
    """An invented page in one of many usual layouts, its main text marked ``data-wanted``."""
    word = lambda: "".join(rng.choices("aeioubcdlmnprst", k=rng.randint(2, 9)))
    words = lambda most: " ".join(word() for _ in range(rng.randint(1, most)))
    pick = lambda *options: rng.choice(options)
    sentence = lambda: words(pick(2, 15, 60)).capitalize() + "."

    def links() -> str:
        return "<ul>" + "".join(f"<li><a href='/{word()}'>{words(3)}</a></li>" for _ in range(rng.randint(2, 9))) + "</ul>"

    def named(*names: str) -> str:
        return pick(*(f' {pick("class", "id")}="{n}"' for n in names))

    def text(most: int) -> str:
        return "".join(f"<p>{sentence()}</p>" if rng.random() < 0.8 else sentence() for _ in range(rng.randint(1, most)))

    def block(*options: tuple[str, str], inside: str) -> str:
        tag, attributes = pick(*options)
        return f"<{tag}{attributes}>{inside}</{tag}>"

    menu = lambda: block(("nav", ""), ("div", named("menu", "nav-main", "breadcrumbs")), inside=pick(links(), words(5)))
    top = lambda: block(("header", ""), ("div", named("header", "masthead")), inside=pick("", f"<h1>{words(5)}</h1>") + pick(links(), text(1)))
    foot = lambda: block(("footer", ""), ("div", named("footer", "site-footer copyright")), inside=pick(links(), "&copy; " + sentence(), text(2)))
    side = lambda: block(("aside", ""), ("div", named("sidebar", "widget", "related-posts")), inside=f"<h3>{words(3)}</h3>" + pick(links(), text(3)))
    advert = lambda: block(("div", named("ad", "ads", "advert", "sponsored", "promo-box")), ("aside", named("ad")), inside=pick(sentence(), text(2)))
    form = lambda: block(("form", ""), ("div", named("newsletter", "search-form", "share")), inside=pick(f"<label>{words(4)}</label><button>{word()}</button>", text(1)))
    notice = lambda: block(("div", named("cookie-notice", "alert", "consent", "notice")), ("dialog", ""), inside=pick(sentence(), text(2)))
    remarks = lambda: block(
        ("section", named("comments", "discussion")), ("div", named("comments", "comment-list", "disqus")),
        inside="".join(f"<div{named('comment', 'reply')}>{text(3)}</div>" for _ in range(rng.randint(1, 5))),
    )
    extras = (menu, side, advert, form, notice, remarks)

    mark = " data-wanted"

    def part() -> str:
        p = lambda: f"<p{mark}>{pick('', '', '<b>')}{sentence()}{pick('', '', '<br>')}{pick('</p>', '</p>', '')}"
        return pick(
            p, p, p, p, p,
            lambda: f"<h{(n := rng.randint(2, 4))}{mark}>{words(8)}</h{n}>",
            lambda: f"<ul{mark}>" + "".join(f"<li{mark}>{sentence()}" for _ in range(rng.randint(2, 6))) + "</ul>",
            lambda: f"<blockquote{mark}><p{mark}>{sentence()}</p></blockquote>",
            lambda: f"<pre{mark}>{words(20)}</pre>",
            lambda: f"<table{mark}><tr{mark}><td{mark}>{words(4)}<td{mark}>{words(4)}</table>",
            lambda: f"<div{mark}>{sentence()}</div>",
            lambda: f"<figure{mark}><img src=x><figcaption{mark}>{sentence()}</figcaption></figure>",
        )()

    parts = [f"<h1{mark}>{words(12)}</h1>"] * rng.randint(0, 1) + [part() for _ in range(pick(1, 4, 12, 30))]
    for _ in range(pick(0, 0, 1, 2)):
        parts.insert(rng.randint(1, len(parts)), pick(*extras)())
    tag, attributes = pick(("article", ""), ("article", ""), ("main", ""), ("div", named("content", "post-body", "entry", "article-text", "main")), ("section", named("story", "content")), ("div", ""))
    body = f"<{tag}{attributes}{mark}>{''.join(parts)}</{tag}>"
    for _ in range(pick(0, 0, 1, 2)):
        body = f"<{pick('div', 'main', 'section')}{pick('', named('wrapper', 'container', 'main', 'page'))}{mark}>{pick('', advert(), menu())}{body}{pick('', side(), remarks())}</div>"
    before = [part() for part in rng.sample((menu, top, advert, notice), rng.randint(0, 4))]
    after = [part() for part in rng.sample((side, remarks, form, advert, foot, foot), rng.randint(0, 4))]
    return f"<html{mark}><head><title>{words(9)}</title></head><body{mark}>{''.join(before)}{body}{''.join(after)}</body></html>"


def fit_main_text(pages: int = 800, seed: int = 5) -> BoostedTrees:
    """Learn which nodes hold main text from ``pages`` invented pages."""
    rng = random.Random(seed)
    read = [read_page(example_page(rng)) for _ in range(pages)]
    return BoostedTrees.fitted(np.concatenate([features(p) for p in read]), np.concatenate([p.marked for p in read]).astype(float))


def main_texts(sources: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page: its blocks in page order, with an empty line between."""
    pages = [read_page(s) for s in sources]
    if not pages:
        return []
    odds = model.score(np.concatenate([features(p) for p in pages]))
    out, at = [], 0
    for page in pages:
        kept = wanted_nodes(page, odds[at : at + len(page.tags)])
        at += len(page.tags)
        out.append("\n\n".join(text for node, text in page.blocks if kept[node]))
    return out


def main_text(model: BoostedTrees, source: Column) -> Column:
    """The main text of each page's whole HTML; empty for null, empty and textless pages."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        texts: list[str] = []
        for start in range(0, len(pages), 500):
            texts += main_texts(pages.iloc[start : start + 500].tolist(), model)
        return pd.Series(texts, dtype=object)

    return extracted(source)
