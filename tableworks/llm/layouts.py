"""Labelled pages to train the main-text model on.

No two sites mark up their pages alike, so the training set consists of many page
layouts put together from typical parts, each known to be main text or not. All names and texts are made up.
"""

from __future__ import annotations

import random

LETTERS = "etaoinshrdlucmfwypvbgk"
# Typical class names of the parts around the main text, by what they hold.
MENU = ["menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "topnav", "tabs", "toc", "pagination", "pager"]
HEADER = ["header", "masthead", "banner", "top", "site-header", "logo", "branding"]
FOOTER = ["footer", "site-footer", "bottom", "copyright", "legal", "colophon"]
SIDE = ["sidebar", "aside", "widget", "rail", "related", "recommended", "popular", "trending", "more-stories", "tags", "categories", "archive"]
NOTICE = ["cookie", "cookie-banner", "consent", "notice", "gdpr", "popup", "modal", "alert", "overlay", "paywall", "newsletter", "subscribe", "disclaimer", "privacy"]
ADVERT = ["ad", "ads", "advert", "advertisement", "adsense", "sponsored", "sponsor", "promo", "promotion", "banner-ad", "affiliate"]
SHARE = ["share", "social", "sharing", "follow", "byline", "meta", "author-box", "rating"]
COMMENT = ["comment", "comments", "comment-list", "discussion", "replies", "reply", "respond", "disqus", "reader-comments", "user-comment", "feedback"]
CONTENT = ["content", "article", "post", "entry", "entry-content", "post-body", "story", "main", "text", "body-text", "article-body", "page-content"]


class Composer:
    def __init__(self, seed: int) -> None:
        self.pick = random.Random(seed)
        self.html: list[str] = []
        self.labels: list[bool] = []

    def words(self, low: int, high: int) -> str:
        r = self.pick
        return " ".join("".join(r.choice(LETTERS) for _ in range(r.randint(2, 9))) for _ in range(r.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(4, 18).capitalize() + self.pick.choice("...?!") for _ in range(self.pick.randint(low, high)))

    def block(self, tag: str, text: str, main: bool) -> None:
        """One block of text; most are closed properly."""
        self.html.append(f"<{tag}>{text}" + f"</{tag}>" * (self.pick.random() < 0.9 or tag != "p"))
        self.labels.append(main)

    def open(self, tags: list[str], names: list[str]) -> str:
        tag, name = self.pick.choice(tags), self.pick.choice(names)
        plain = tag not in ("div", "section", "ul", "td") and self.pick.random() < 0.5
        self.html.append(f"<{tag}>" if plain else f'<{tag} {self.pick.choice(["class", "class", "id"])}="{name}">')
        return f"</{tag}>"

    def links(self, tags: list[str], names: list[str]) -> None:
        end = self.open(tags, names)
        self.html.append("<ul>")
        for _ in range(self.pick.randint(2, 8)):
            self.block("li", f'<a href="/x">{self.words(1, 5)}</a>', False)
        self.html.append("</ul>" + end)

    def aside(self, tags: list[str], names: list[str], low: int = 1, high: int = 3) -> None:
        end = self.open(tags, names)
        for _ in range(self.pick.randint(low, high)):
            self.block(self.pick.choice(["p", "p", "div", "h3"]), self.sentences(1, 4) if self.pick.random() < 0.7 else self.words(1, 6), False)
        self.html.append(end)

    def form(self) -> None:
        self.html.append("<form>")
        self.block(self.pick.choice(["label", "p", "div"]), self.words(1, 8), False)
        self.html.append("<input></form>")

    def comments(self) -> None:
        end = self.open(["section", "div", "div", "ol"], COMMENT)
        self.block("h3", self.words(1, 3), False)
        for _ in range(self.pick.randint(1, 6)):
            inner = self.open(["div", "article", "li"], COMMENT)
            self.block("p", self.sentences(1, 5), False)
            self.html.append(inner)
        self.html.append(end)

    def article(self) -> None:
        chance = self.pick.random
        end = self.open(["article", "article", "main", "div", "div", "section", "td"], CONTENT)
        if chance() < 0.8:
            self.block("h1", self.words(3, 12), True)
        if chance() < 0.2:
            self.aside(["div", "span"], SHARE, 1, 1)
        for _ in range(self.pick.choice([1, 2, 4, 8, 14])):
            kind = chance()
            if kind < 0.75:
                self.block("p", self.sentences(1, 8) if chance() < 0.9 else self.words(1, 4), True)
            elif kind < 0.83:
                self.block(self.pick.choice(["h2", "h3"]), self.words(1, 8), True)
            elif kind < 0.90:
                self.html.append("<ul>")
                for _ in range(self.pick.randint(2, 5)):
                    self.block("li", self.words(2, 20), True)
                self.html.append("</ul>")
            elif kind < 0.95:
                self.block(self.pick.choice(["blockquote", "pre", "figcaption", "td", "dd"]), self.sentences(1, 3), True)
            else:
                self.pick.choice([self.form, lambda: self.aside(["div", "aside"], ADVERT + NOTICE + SIDE, 1, 2)])()
        if chance() < 0.15:
            self.comments()
        self.html.append(end)

    def page(self) -> tuple[str, list[bool]]:
        chance = self.pick.random
        before = [
            lambda: self.links(["nav", "div", "ul"], MENU), lambda: self.aside(["header", "div"], HEADER, 1, 2), lambda: self.aside(["div", "section"], NOTICE, 1, 2),
            lambda: self.aside(["div", "aside"], ADVERT, 1, 2), lambda: self.links(["aside", "div"], SIDE), self.form,
        ]
        after = [
            self.comments, lambda: self.aside(["aside", "div"], SIDE), lambda: self.links(["aside", "div", "nav"], SIDE + MENU), lambda: self.aside(["div", "aside"], ADVERT, 1, 2),
            lambda: self.aside(["div", "section"], NOTICE, 1, 2), lambda: self.aside(["div", "p"], SHARE, 1, 1), self.form,
        ]
        self.html.append("<html><body>")
        for part in self.pick.sample(before, len(before)):
            if chance() < 0.4:
                part()
        self.article()
        for part in self.pick.sample(after, len(after)):
            if chance() < 0.35:
                part()
        if chance() < 0.85:
            self.aside(["footer", "footer", "div"], FOOTER, 1, 2)
        return "".join(self.html), self.labels


def labelled_pages(count: int = 600, seed: int = 7) -> list[tuple[str, list[bool]]]:
    """``count`` pages, each with a label for every text block in page order: true for main text."""
    return [Composer(seed * 1_000_003 + n).page() for n in range(count)]
