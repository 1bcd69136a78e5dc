"""Labelled pages for training the main-text model.

The pages are made up for training: common site layouts, filled with invented
words, in which ``data-main`` marks what belongs to the article (1) or not (0).
An element without the mark has the label of the element around it.
"""

from __future__ import annotations

import random

# Wrappers seen around an article, and around the other parts of a page.
ARTICLES = (
    "article", "main", 'div class="article-body"', 'div class="post-content"', 'div id="content"',
    'div class="entry"', 'section class="story"', 'div class="text"', 'td class="content"', "div",
)
MENUS = ("nav", 'div class="menu"', 'ul class="navigation"', 'div id="navbar"', 'div role="navigation"')
HEADERS = ("header", 'div class="header"', 'div id="masthead"', 'div class="site-header top-bar"')
FOOTERS = ("footer", 'div class="footer"', 'div id="site-footer"', 'div class="copyright legal"')
SIDEBARS = ("aside", 'div class="sidebar"', 'div id="right-column" class="widget"', 'div class="related-links"')
NOTICES = (
    'div class="cookie-notice"', 'div class="notice"', 'div class="newsletter-banner"', 'div class="alert"',
    'div id="consent" role="dialog"', 'div class="popup modal"',
)
ADVERTS = ('div class="ad"', 'div class="advert"', 'div class="ads sponsored"', 'div id="promo"', 'aside class="ad-slot"')
COMMENTS = ('div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div class="replies discussion"')
FORMS = ("form", 'form class="search"', 'div class="subscribe signup"')


def labelled_page(seed: int) -> str:
    """One page; equal seeds give equal pages."""
    pick = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ten", "sur", "va", "eli", "dor", "qu", "ash", "in", "é")

    def words(least: int, most: int) -> str:
        count = pick.randint(least, most)
        return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(count))

    def sentence(least: int = 3, most: int = 18) -> str:
        return words(least, most).capitalize() + pick.choice((".", ".", ".", "?", "!", ", " + words(2, 6) + "."))

    def prose(most: int = 8) -> str:
        return " ".join(sentence() for _ in range(pick.randint(1, most)))

    def element(opening: str, inner: str, label: int | None = None) -> str:
        mark = "" if label is None else f' data-main="{label}"'
        return f"<{opening}{mark}>{inner}</{opening.split()[0]}>"

    def links() -> str:
        items = [f'<a href="/{i}">{words(1, 3)}</a>' for i in range(pick.randint(2, 9))]
        return element("ul", "".join(f"<li>{item}</li>" for item in items)) if pick.random() < 0.7 else " ".join(items)

    def paragraph() -> str:
        kind = pick.random()
        if kind < 0.75:
            return element("p", prose().replace(" ", f' <a href="/x">{words(1, 2)}</a> ', 1 if kind < 0.2 else 0))
        if kind < 0.82:
            return element("h2", words(1, 6))
        if kind < 0.89:
            return element("ul", "".join(element("li", sentence()) for _ in range(pick.randint(1, 5))))
        if kind < 0.93:
            return element("blockquote", prose(3))
        if kind < 0.96:
            return element("pre", words(3, 20))
        return element("div", prose(3))

    def outside(kinds: tuple, inner: str) -> str:
        return element(pick.choice(kinds), inner, 0)

    body = [paragraph() for _ in range(pick.choice((1, 1, 2, 4, 8, 16)))]
    if pick.random() < 0.3:
        body.insert(pick.randint(0, len(body)), outside(ADVERTS, pick.choice((prose(2), links()))))
    if pick.random() < 0.15:
        body.insert(pick.randint(0, len(body)), outside(SIDEBARS, element("h3", words(1, 3)) + links()))
    if pick.random() < 0.15:
        body.append(outside(COMMENTS, "".join(element("p", prose(3)) for _ in range(3))))
    if pick.random() < 0.8:
        body.insert(0, element("h1", words(1, 12)))
    plain = pick.random() < 0.1  # no wrapper: headings and paragraphs lie in the body
    if plain:
        article = "".join(f'<{part[1:].split(">", 1)[0]} data-main="1">{part.split(">", 1)[1]}'
                          if "data-main" not in part.split(">", 1)[0] else part for part in body)
    else:
        article = element(pick.choice(ARTICLES), "".join(body), 1)
    parts = [article]
    for chance, kinds, inner, ahead in (
        (0.7, MENUS, links(), True), (0.5, HEADERS, element("h2", words(1, 4)) + pick.choice((links(), words(2, 6))), True),
        (0.4, ADVERTS, pick.choice((prose(3), words(2, 12))), True), (0.3, NOTICES, element("p", prose(2)), True),
        (0.3, FORMS, words(1, 4) + "<input><button>" + words(1, 2) + "</button>", True),
        (0.4, SIDEBARS, element("h3", words(1, 3)) + pick.choice((links(), element("p", prose(2)))), False),
        (0.3, NOTICES, prose(2), False), (0.2, ADVERTS, prose(2), False),
        (0.4, COMMENTS, "".join(element(pick.choice(("p", "li", "div")), prose(4)) for _ in range(pick.randint(1, 6))), False),
        (0.8, FOOTERS, pick.choice((words(2, 10), prose(2), links())) + " &copy; 2020", False),
    ):
        if pick.random() < chance:
            parts.insert(0 if ahead else len(parts), outside(kinds, inner))
    page = "".join(parts)
    if not plain and pick.random() < 0.4:
        page = element(pick.choice(("div", 'div class="wrapper"', 'div id="page" class="container"')), page, 0)
    return f'<html><body data-main="0">{page}</body></html>'


def labelled_pages(count: int) -> list[str]:
    return [labelled_page(seed) for seed in range(count)]
