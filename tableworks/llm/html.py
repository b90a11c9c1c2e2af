"""Main-text extraction from web pages by a conditional random field.

A page is a sequence of text blocks, the leaves of its element tree. Each is main text
or not, and neighbours mostly agree. A linear-chain conditional random field weighs a
block's enclosing elements, their class names and the shape of its text together with
its neighbours' labels. It is trained on labelled pages, and the Viterbi algorithm finds
the best labels of a page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableworks.llm.layouts import labelled_pages

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
UNSEEN = frozenset("script style head title template noscript svg iframe object select datalist button textarea canvas audio video".split())
# Unseen elements that may hold whole sections. The others have been left open by mistake when a section starts.
HOLDERS = frozenset("template noscript object canvas audio video".split())
# End tags inside these do not close anything outside.
SEALED = frozenset("template object".split())
SECTIONING = frozenset("article aside body footer header main nav section".split())
# An opening tag of the key ends an open element of the value.
ENDS = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "body": {"head"}}
# Elements that hold blocks; an end tag inside them does not close anything outside.
SECTIONS = frozenset("article aside body div footer form header main nav section table ul ol".split())


class BlockParser(HTMLParser):
    """Splits a page into blocks ``(text, features)``; tolerates unclosed and stray tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, list[str]]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        # Counts over the open elements, so that deep pages need no walk through them.
        self.names: Counter[str] = Counter()
        self.tags: Counter[str] = Counter()
        self.since_section: list[Counter[str]] = [Counter()]  # tags opened since each open section
        self.unseen = ""
        self.inside: Counter[str] = Counter()  # open elements in the unseen one
        self.inline: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def enter(self, tag: str, names: tuple[str, ...]) -> None:
        self.open.append((tag, names))
        self.names.update(names)
        self.tags[tag] += 1
        if tag in SECTIONS:
            self.since_section.append(Counter())
        else:
            self.since_section[-1][tag] += 1

    def leave(self) -> str:
        tag, names = self.open.pop()
        for name in names:
            self.names[name] -= 1
            if not self.names[name]:
                del self.names[name]
        self.tags[tag] -= 1
        if tag in SECTIONS:
            self.since_section.pop()
        else:
            self.since_section[-1][tag] -= 1
        return tag

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.features(text)))
        self.parts, self.linked = [], 0

    def features(self, text: str) -> list[str]:
        names = set(self.names)
        n = len(text)
        names.add("in:" + self.open[-1][0] if self.open else "in:")
        names.add(f"size:{min(n, 1000).bit_length()}")
        names.add(f"links:{min(4, 4 * self.linked // n)}")
        names.add("ends:" + ("stop" if text[-1] in ".!?\"”»…" else "open"))
        if "©" in text:
            names.add("copyright sign")
        return list(names)

    def ends_unseen(self, tag: str) -> bool:
        """Whether an opening ``tag`` shows that the unseen element is over, though it was not closed."""
        if self.unseen in ("head", "title") and tag in ("body", "article", "div", "p", "nav", "main"):
            return True
        return tag in SECTIONING and self.unseen not in HOLDERS and not self.inside["foreignobject"]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if not self.ends_unseen(tag):
                self.inside[tag] += tag not in VOID
                return
            self.unseen = ""
        if tag in UNSEEN:
            self.unseen = tag
            self.inside.clear()
            return
        if tag in INLINE:
            self.inline[tag] += tag not in VOID
            self.in_link = tag == "a" or self.in_link
            if tag == "br":
                self.parts.append(" ")
            return
        self.flush()
        self.in_link = False
        if tag in VOID:
            return
        if self.open and self.open[-1][0] in ENDS.get(tag, ()):
            self.leave()
        names = ["tag:" + tag]
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names += ["name:" + w for w in re.findall("[a-z]+", value.lower())]
            elif key == "hidden" or key == "style" and value and "none" in value:
                names.append("hidden")
        self.enter(tag, tuple(names))

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if self.inside[tag]:
                self.inside[tag] -= 1
                return
            if tag == self.unseen:
                self.unseen = ""
                return
            encloses = self.inline[tag] or self.tags[tag]
            if self.unseen in SEALED or not encloses:
                return
            self.unseen = ""
        if tag in INLINE:
            self.inline[tag] = max(0, self.inline[tag] - 1)
            self.in_link = self.in_link and tag != "a"
            return
        self.flush()
        self.in_link = False
        # Only the end of a section closes other sections.
        if (self.tags if tag in SECTIONS else self.since_section[-1])[tag]:
            while self.leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[tuple[str, list[str]]]:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


class MainTextModel:
    """Weights of a two-label conditional random field; positive ones speak for main text."""

    def __init__(self, weights: dict[str, float], change: float, first: float) -> None:
        self.weights, self.change, self.first = weights, change, first

    def label(self, features: list[list[str]]) -> list[bool]:
        """The best labels of a page's blocks, by the Viterbi algorithm."""
        weight, change = self.weights.get, self.change
        main, other, back = self.first, 0.0, []
        for i, names in enumerate(features):
            if i:
                back.append((main >= other - change, main - change > other))
                main, other = max(main, other - change), max(other, main - change)
            for name in names:
                main += weight(name, 0.0)
        labels = [main > other]
        for from_main_if_main, from_main_if_other in reversed(back):
            labels.append(from_main_if_main if labels[-1] else from_main_if_other)
        return labels[::-1][: len(features)]


def train(pages: list[tuple[list[list[str]], list[bool]]], steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> MainTextModel:
    """Fit the model to pages' block features and labels by gradient ascent on the conditional likelihood.

    All pages move through the forward and backward passes side by side, one block at a time.
    """
    pages = [p for p in pages if p[1]]
    names = {n: i for i, n in enumerate(sorted({n for blocks, _ in pages for b in blocks for n in b}))}
    width, length = len(pages), max(len(labels) for _, labels in pages)
    page, block, feature = map(np.array, zip(*((p, b, names[n]) for p, (blocks, _) in enumerate(pages) for b, own in enumerate(blocks) for n in own)))
    sizes = np.array([len(labels) for _, labels in pages])
    there = np.arange(length) < sizes[:, None]
    truth = np.zeros((width, length))
    for p, (_, labels) in enumerate(pages):
        truth[p, : len(labels)] = labels
    same = (truth[:, 1:] == truth[:, :-1]) & there[:, 1:]
    theta = np.zeros(len(names) + 2)  # then the cost of a change, and the first block's weight
    speed, size = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        score = np.zeros((width, length))
        np.add.at(score, (page, block), theta[feature])
        score[:, 0] += theta[-1]
        change = -theta[-2]
        both = np.zeros((2, width, length))  # log sums of all labellings up to and from each block; 0: other, 1: main
        both[1, :, 0] = score[:, 0]
        for i in range(1, length):
            a, b = both[:, :, i - 1]
            both[:, :, i] = np.logaddexp(a, b + change), np.logaddexp(b, a + change) + score[:, i]
        after = np.zeros((2, width, length))
        for i in range(length - 2, -1, -1):
            a, b = after[0, :, i + 1], after[1, :, i + 1] + score[:, i + 1]
            after[:, :, i] = np.where(there[:, i + 1], (np.logaddexp(a, b + change), np.logaddexp(b, a + change)), 0.0)
        total = np.logaddexp(*(both + after)[:, :, 0])[:, None]
        main = np.exp((both + after)[1] - total) * there
        stay = np.exp(both[0, :, :-1] + after[0, :, 1:] - total) + np.exp(both[1, :, :-1] + score[:, 1:] + after[1, :, 1:] - total)
        gap = truth * there - main
        slope = np.bincount(feature, gap[page, block], len(theta))
        slope[-2] = ((~same).astype(float) - (1 - stay))[there[:, 1:]].sum() * -1
        slope[-1] = gap[:, 0].sum()
        slope = slope / width - decay * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        theta += rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return MainTextModel({n: float(theta[i]) for n, i in names.items()}, float(theta[-2]), float(theta[-1]))


@lru_cache(maxsize=2)
def default_model(pages: int = 600) -> MainTextModel:
    """The model trained on ``pages`` labelled layouts."""
    return train([([f for _, f in page_blocks(html)], labels) for html, labels in labelled_pages(pages)])


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """Main text of each row of ``pages(page_id, url, html)``: ``page_id, url, text``.

    ``text`` has one line for each block of main text, with character references decoded
    and white space reduced to single spaces. It is empty for null and empty pages and
    for those without main text. Other columns are ignored, repeated pages keep their rows.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html").to_pylist():
                blocks = page_blocks(html)
                labels = model.label([f for _, f in blocks])
                texts.append("\n".join(text for (text, _), main in zip(blocks, labels) if main))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
