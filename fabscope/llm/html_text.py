"""Main text of web pages, chosen by the ratios of their tag paths.

Text of one kind sits under one path of tags: paragraphs under one, menu
entries under another. For every path of a page the length of its text and
its punctuation are summed up and set against the number of its text nodes.
The ratios are smoothed over neighbouring nodes and multiplied, and the paths
above a threshold are content. The element that holds most of their text is
the article, and everything in it counts, short list items and captions
included. So does content outside it, with its headings and what lies between.

Markup may name an element as something else than the article, such as a form,
an advert or comments. The name counts only if the element does not hold the
page's main content: some pages put everything into one form.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.llm.common import load

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "rp", "rt",
          "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "annotation", "annotation-xml", "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "msqrt", "mstyle", "msub", "msubsup", "msup",
          "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}
# Elements whose text a page does not show as such.
UNSEEN = {"annotation", "annotation-xml", "audio", "canvas", "datalist", "iframe", "object", "option", "script", "select", "style", "svg", "template", "textarea", "title", "video"}
# Elements beside an article, and others that are so unless they hold the page's main content.
BESIDE = {"aside", "button", "footer", "label", "menu", "nav"}
NOISE = BESIDE | {"dialog", "fieldset", "form", "noscript"}
# Words in class, id or role that name something else than the article.
NOISE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|modal|nav\w*"
    r"|newsletter|pagination|popup|promo\w*|replies|respond|sharing|sidebar|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
# Words that can also be about the subject, as in related-work or share-price.
DOUBTFUL_NAME = re.compile(r"(?:^|[\s_-])(?:banner|menu|notices?|related|search|share|social)(?=$|[\s_-])", re.I)
# An opening tag ends an open element of these kinds, whose end tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
SMOOTHING = np.array([1.0, 4.0, 6.0, 4.0, 1.0]) / 16
THRESHOLD = 0.5
ARTICLE_SHARE = 0.8
NOISE_SHARE = 0.2
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARTS = HEADINGS | {"blockquote", "dd", "dl", "dt", "figcaption", "figure", "li", "ol", "p", "pre", "table", "tbody", "tfoot", "thead", "tr", "ul"}

Path = tuple[tuple[str, int], ...]  # (tag, number of the element in the page) from the root


class _Blocks(HTMLParser):
    """Text blocks of a page with the elements around them, and the elements named as noise."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # tag, number, whether its text is unseen, whether it is in an article or in an unseen element, and its path
        self.open: list[tuple[str, int, bool, bool, bool, Path]] = []
        self.count = 0
        self.blocks: list[tuple[Path, str]] = []
        self.text: list[str] = []
        self.path: Path = ()
        self.noise: dict[int, str] = {}  # number and tag, outer elements first
        self.doubtful: set[int] = set()  # those in an article whose names may be about its subject

    def end_block(self) -> None:
        # only white space of HTML and Unicode is collapsed; other characters stay
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.path, text))
        self.text = []

    def close_from(self, i: int) -> None:
        if any(e[0] not in INLINE for e in self.open[i:]):
            self.end_block()
        del self.open[i:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            # a new block ends an open paragraph, and formatting left open in it
            closed = ENDS.get(tag, set()) if tag in ENDS else {"p"}
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in closed:
                    self.close_from(i)
                    break
                if self.open[i][0] not in INLINE:
                    break
        if tag in VOID:
            return
        given = dict(attrs)
        names = " ".join(given.get(a) or "" for a in ("class", "id", "role"))
        _, _, hidden, article, covered, path = self.open[-1] if self.open else ("", 0, False, False, False, ())
        named = tag not in ("html", "body", "article", "main")
        noise = tag in NOISE or tag == "header" and not article or "hidden" in given or given.get("aria-hidden") == "true" or (
            named and bool(NOISE_NAME.search(names)))
        doubtful = not noise and named and bool(DOUBTFUL_NAME.search(names))
        self.count += 1
        if noise or doubtful:
            self.noise[self.count] = tag
        if doubtful and article:
            self.doubtful.add(self.count)
        covered = covered or tag in UNSEEN
        # a part of a block has no path of its own, so its name alone decides
        unseen = noise or hidden or tag in UNSEEN or doubtful and not article if tag in INLINE else covered
        if tag not in INLINE or self.count in self.noise:
            path = (*path, (tag, self.count))
        self.open.append((tag, self.count, unseen, article or tag in ("article", "main"), covered, path))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                return
            # an end tag of formatting does not reach out of its block
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            if not self.text:
                self.path = self.open[-1][5] if self.open else ()
            self.text.append(data)


def page_blocks(html: str) -> list[tuple[Path, str]]:
    """The page's text blocks without noise."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return without_noise(parser.blocks, parser.noise, parser.doubtful)


def without_noise(blocks: list[tuple[Path, str]], noise: dict[int, str], doubtful: set[int]) -> list[tuple[Path, str]]:
    """Leave out the elements in ``noise``, except those that hold the main content.

    An element holds it if it has a fair share of the page's content, and more
    than all blocks outside such elements. Where an article lies beside it,
    and for elements such as menus, it must also hold an article or a main
    heading of its own: comments can be longer than what they comment on.
    A ``doubtful`` one is left out only if most of its text lies on paths that are not content.
    """
    if not blocks or not noise:
        return blocks
    noise = dict(noise)
    sizes = np.array([len(text) for _, text in blocks])
    content = sizes * content_nodes(blocks)
    held: dict[int, list[int]] = defaultdict(list)
    for i, (path, _) in enumerate(blocks):
        for _, n in path:
            if n in noise:
                held[n].append(i)
    # judged by its own paths alone, whatever is next to it
    alone = sizes * content_nodes(blocks, smoothing=np.ones(1)) if doubtful else content
    inside = np.zeros(len(blocks), int)  # elements in `noise` around each block
    for n in list(held):
        if n in doubtful and 2 * alone[held[n]].sum() >= sizes[held[n]].sum():
            del noise[n], held[n]
        else:
            inside[held[n]] += 1
    mains = {i: found for i, (path, _) in enumerate(blocks) if (found := [(tag, m) for tag, m in path if tag in ("article", "main", "h1")])}
    for n in sorted(held):
        size = content[held[n]].sum()
        if size < NOISE_SHARE * content.sum() or size <= content[inside == 0].sum():
            continue
        around = {m for _, m in blocks[held[n][0]][0] if m < n} if mains else set()
        own = any(m > n and m not in noise for i in (held[n] if mains else ()) for _, m in mains.get(i, ()))
        beside = any(tag != "h1" and m not in around for i, found in mains.items() if not inside[i] for tag, m in found)
        if own or not beside and noise[n] not in BESIDE:
            del noise[n]
            inside[held[n]] -= 1
    return [block for block, n in zip(blocks, inside) if not n]


def content_nodes(blocks: list[tuple[Path, str]], threshold: float = THRESHOLD, smoothing: np.ndarray = SMOOTHING) -> np.ndarray:
    """Which blocks lie on a path whose fused ratio reaches ``threshold`` times the page's mean."""
    names: dict[int, str] = {0: ""}
    for path, _ in blocks:
        if path and path[-1][1] not in names:
            above = path[-2][1] if len(path) > 1 else 0
            names[path[-1][1]] = f"{names[above]}/{path[-1][0]}" if above in names else "".join(f"/{tag}" for tag, _ in path)
    paths = [names[path[-1][1] if path else 0] for path, _ in blocks]
    nodes, chars, marks = Counter(paths), Counter(), Counter()
    for p, (_, text) in zip(paths, blocks):
        chars[p] += len(text)
        marks[p] += len(PUNCTUATION.findall(text))

    def smooth(values: list[float]) -> np.ndarray:
        return np.convolve(np.pad(values, len(smoothing) // 2, mode="edge"), smoothing, mode="valid")

    fused = smooth([chars[p] / nodes[p] for p in paths]) * smooth([(1 + marks[p]) / nodes[p] for p in paths])
    # the mean of a path, so that a menu is not content because its last entry is next to the article
    total: dict[str, float] = defaultdict(float)
    for p, value in zip(paths, fused):
        total[p] += value
    return np.array([total[p] / nodes[p] for p in paths]) >= threshold * fused.mean()


def main_text(html: str | None) -> str:
    """Text of the article in ``html``; empty if there is none."""
    blocks = page_blocks(html or "")
    if not blocks:
        return ""
    chosen = content_nodes(blocks)
    # content in each element: first its own, then, from the last element back, that of the elements in it
    weight: Counter = Counter()
    found: dict[int, Path] = {0: ()}
    for (path, text), content in zip(blocks, chosen):
        if content:
            weight[path[-1][1] if path else 0] += len(text)
            for depth in range(len(path), 0, -1):
                if path[depth - 1][1] in found:
                    break
                found[path[depth - 1][1]] = path[:depth]
    for n in sorted(found, reverse=True)[:-1]:
        weight[found[n][-2][1] if len(found[n]) > 1 else 0] += weight[n]
    # the deepest element that still holds most of the content
    article = max((found[n] for n in found if weight[n] >= ARTICLE_SHARE * weight[0]), key=len)
    # a list, table or quote is a part of an article; a single table cell with all the content is layout
    for depth, (tag, _) in enumerate(article):
        if tag == "article":
            article = article[:depth + 1]
            break
    else:
        while article and article[-1][0] in PARTS:
            article = article[:-1]
    kept = [i for i, (path, _) in enumerate(blocks) if chosen[i] or path[:len(article)] == article]
    first, last = kept[0], kept[-1]
    while first and any(tag in HEADINGS for tag, _ in blocks[first - 1][0]):
        first -= 1
    return " ".join(text for _, text in blocks[first:last + 1])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row; a null html gives an empty text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            text = [main_text(h) for h in b["html"]]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": text, "n_chars": [len(t) for t in text]})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(run, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_text(load(spark, base_dir, "pages"))
