"""Labelled example pages for training the main text extractor.

Pages are composed at random from parts that web pages have: articles in many kinds of
markup, and around or inside them menus, headers, footers, sidebars, notices, adverts,
forms and comments. All content is made up. The attribute ``LABEL`` says whether an
element, and what is inside it, belongs to the main text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LABEL = "data-main"

ARTICLE = ["article", "main", 'div class="article"', 'div class="post-content"', 'div id="content"', 'div class="entry"',
           'section class="story"', 'div id="main"', 'div class="text"', "div", "section", 'div role="main"']
MENUS = ["nav", 'div class="menu"', 'ul class="nav"', 'div id="navigation"', 'div class="breadcrumb"', 'nav class="pagination"', 'div class="links"']
HEADERS = ["header", 'div class="header"', 'div id="masthead"', 'div class="topbar"', 'header role="banner"']
FOOTERS = ["footer", 'div class="footer"', 'div id="copyright"', 'div class="legal"', 'footer role="contentinfo"']
SIDEBARS = ["aside", 'div class="sidebar"', 'div class="widget"', 'div class="related"', 'section class="recommended"', 'div id="popular"', 'aside class="author"']
ADVERTS = ['div class="ad"', 'div class="advert"', 'div id="ads"', 'p class="ad"', 'div class="sponsored"', 'aside class="promo"', 'div class="banner"', 'section class="advertisement"']
NOTICES = ['div class="cookie-notice"', 'div id="consent"', 'p class="notice"', 'div class="alert"', 'div class="gdpr popup"', 'div role="dialog" class="modal"', 'div class="message"']
FORMS = ["form", 'form class="search"', 'div class="newsletter"', 'form id="login"', 'div class="subscribe"', 'div class="share"', 'div class="social"']
COMMENTS = ['div class="comments"', 'section id="comments"', 'div id="disqus"', 'ol class="comment-list"', 'div class="replies"', 'section class="discussion"']


class Composer:
    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)
        syllables = "an be co de el fi ga ho in ka la me no or pa ri se ta un vo".split()
        self.words = ["".join(self.random.choice(syllables, self.random.integers(1, 5))) for _ in range(400)]

    def chance(self, p: float) -> bool:
        return self.random.random() < p

    def one(self, choices: list):
        return choices[self.random.integers(len(choices))]

    def sentence(self, least: int = 1, most: int = 25) -> str:
        words = [self.one(self.words) for _ in range(self.random.integers(least, most + 1))]
        if len(words) > 6 and self.chance(0.5):
            words[3] += ","
        return " ".join(words).capitalize() + self.one([".", ".", ".", "?", ""])

    def text(self, least: int, most: int) -> str:
        return " ".join(self.sentence() for _ in range(self.random.integers(least, most + 1)))

    def element(self, opening: str, inner: str, label: str = "") -> str:
        return f"<{opening}{label and f' {LABEL}="{label}"'}>{inner}</{opening.split()[0]}>"

    def links(self) -> str:
        items = [f'<a href="/">{self.sentence(1, 4)}</a>' for _ in range(self.random.integers(2, 12))]
        return self.element("ul", "".join(f"<li>{i}</li>" for i in items)) if self.chance(0.7) else " | ".join(items)

    def part(self, openings: list[str]) -> str:
        """A part of the page that is not its article."""
        kind = self.random.integers(4)
        if openings in (MENUS,) or kind == 0 and openings is not ADVERTS:
            inner = self.links()
        elif openings is COMMENTS:
            inner = "".join(self.element(self.one(["div", "li", "article", 'div class="comment"']), f"<p>{self.text(1, 5)}</p>") for _ in range(self.random.integers(1, 8)))
            inner = f"<h3>{self.sentence(1, 3)}</h3>" * self.chance(0.6) + inner
        elif openings is FORMS:
            inner = f'<label>{self.sentence(1, 4)}</label><input name="q"><button>{self.sentence(1, 2)}</button>'
            inner = f"<p>{self.text(1, 2)}</p>" * self.chance(0.5) + inner
        elif kind == 1:
            inner = f"<h{self.random.integers(1, 5)}>{self.sentence(1, 6)}</h3>" + f"<p>{self.text(1, 3)}</p>" * self.chance(0.6)
        else:
            inner = self.text(1, 3) if self.chance(0.6) else f"<p>{self.text(1, 3)}</p>"
        return self.element(self.one(openings), inner, "0")

    def paragraph(self) -> str:
        kind = self.random.random()
        if kind < 0.08:
            return self.element(self.one(["ul", "ol"]), "".join(f"<li>{self.sentence()}</li>" for _ in range(self.random.integers(2, 7))))
        if kind < 0.14:
            return self.element(self.one(["h2", "h3", "h4"]), self.sentence(1, 8))
        if kind < 0.18:
            return self.element(self.one(["blockquote", "pre", "figcaption"]), self.text(1, 3))
        if kind < 0.21:
            return f"<table><tr><td>{self.sentence(1, 5)}</td><td>{self.sentence(1, 5)}</td></tr></table>"
        text = self.text(1, 10)
        if self.chance(0.15):
            text += f' <a href="/">{self.sentence(1, 4)}</a> {self.sentence()}'
        return self.element(self.one(["p", "p", "p", "p", "div"]), text)

    def article(self) -> str:
        title = f"<h1>{self.sentence(1, 12)}</h1>" * self.chance(0.85)
        if self.chance(0.2):
            title = self.element(self.one(["header", 'div class="header"']), title + f"<p>{self.sentence(2, 6)}</p>" * self.chance(0.3), "1")
        if self.chance(0.15):
            title += f"<p><b>{self.text(1, 4)}<br>"
        body = [self.paragraph() for _ in range(self.random.integers(not title, 3 if self.chance(0.3) else 15))]
        for openings in (ADVERTS, SIDEBARS, FORMS, NOTICES, MENUS):
            if self.chance(0.08):
                body.insert(self.random.integers(len(body) + 1), self.part(openings))
        inside = "".join(body)
        if self.chance(0.15):
            inside = self.element(self.one(["div", 'div class="body"', "section"]), inside)
        return self.element(self.one(ARTICLE), title + inside, "1")

    def page(self) -> str:
        before = [p for p, often in ((HEADERS, 0.5), (MENUS, 0.7), (NOTICES, 0.25), (ADVERTS, 0.4), (FORMS, 0.2), (SIDEBARS, 0.2)) if self.chance(often)]
        after = [p for p, often in ((COMMENTS, 0.35), (SIDEBARS, 0.4), (ADVERTS, 0.25), (FORMS, 0.2), (MENUS, 0.2), (NOTICES, 0.15), (FOOTERS, 0.8)) if self.chance(often)]
        self.random.shuffle(before)
        middle = self.article() + "".join(self.part(p) for p in after[:-1])
        if self.chance(0.4):
            middle = self.element(self.one(["div", 'div class="container"', 'div id="wrapper"', "main"]), middle, "1")
        return f"<html><body>{''.join(map(self.part, before))}{middle}{''.join(map(self.part, after[-1:]))}</body></html>"


def example_pages(n: int, seed: int) -> Iterator[str]:
    composer = Composer(seed)
    return (composer.page() for _ in range(n))
