"""Generate labelled training pages from an unannotated crawl.

Pages that wrap their article in ``<article>`` or ``<main>`` are labelled from their markup. A model
trained only on those pages would overfit to the two tags, so each page's words are also used to
generate synthetic pages in other common layouts, with and without semantic tags and class names.
The labels of synthetic pages are known by construction.
"""

import random
from collections.abc import Sequence
from html import escape

from feedlake.llm.html_blocks import Block

# Page section -> (semantic HTML tag, if any; common class names).
_PAGE_SECTIONS = {
    "article": (
        "article",
        ["post", "entry-content", "story", "content", "article-body"],
    ),
    "main": ("main", ["main", "page-content"]),
    "header": ("header", ["site-header", "masthead"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs", "pagination"]),
    "footer": ("footer", ["footer", "copyright"]),
    "sidebar": ("aside", ["sidebar", "related", "widget", "share"]),
    "notice": (None, ["cookie-banner", "notice", "consent"]),
    "advert": (None, ["ad", "advert", "sponsored", "promo"]),
    "form": ("form", ["newsletter", "signup"]),
    "comments": (None, ["comments", "discussion", "replies"]),
}


def extract_marked_article(blocks: Sequence[Block]) -> list[str]:
    """Return non-boilerplate block texts in ``<article>``, else in ``<main>``, else ``[]``."""
    unmarked_blocks = [block for block in blocks if block.is_unmarked]
    for tag in ("article", "main"):
        if article_texts := [
            block.text for block in unmarked_blocks if tag in block.element.tags
        ]:
            return article_texts
    return []


class SyntheticPage:
    """A random page generated from ``words``, with its ``html`` and ground-truth ``article`` blocks."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._words = words
        self._random = random.Random(seed)
        self._naming = self._random.choice(
            ["tags", "tags", "classes", "classes", "mixed", "none"]
        )
        self.article: list[str] = []
        top = self._some(0.7, self._header, self._menu)
        top += self._some(0.3, self._notice, self._advert)
        main_content = self._story() + self._some(0.4, self._comments)
        if self._chance(0.4):
            main_content = self._part(
                "main", self._some(0.3, self._menu) + main_content
            )
        columns = self._random.sample([main_content, self._some(0.6, self._sidebar)], 2)
        if self._chance(0.1):
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            middle = self._nested("".join(columns))
        bottom = self._some(0.25, self._form, self._advert, self._notice)
        bottom += self._some(0.85, self._footer)
        self.html = f"<html><body>{top}{middle}{bottom}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _text(self, min_words: int, max_words: int, suffix: str = "") -> str:
        num_words = round(min_words * (max_words / min_words) ** self._random.random())
        return (
            " ".join(self._random.choices(self._words, k=num_words)).rstrip(".,!?")
            or "-"
        ) + suffix

    def _nested(self, inner_html: str) -> str:
        depth = self._random.choice([0, 0, 0, 1, 2])
        return f"{'<div>' * depth}{inner_html}{'</div>' * depth}"

    def _part(self, section: str, inner_html: str, *, marked: bool = False) -> str:
        """Wrap ``inner_html`` in an element for the given page section.

        ``marked`` forces a semantic tag or class name, for sections with no other identifying signal.
        """
        tag, class_names = _PAGE_SECTIONS[section]
        naming_style = self._naming
        if naming_style == "mixed":
            naming_style = self._random.choice(["tags", "classes", "none"])
        if naming_style == "none" and not marked:
            return f"<div>{inner_html}</div>"
        if naming_style == "tags" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        wrapper_tag = self._random.choice(["div", "div", "section"])
        return f'<{wrapper_tag} class="{self._random.choice(class_names)}">{inner_html}</{wrapper_tag}>'

    def _filler(self, min_words: int, max_words: int) -> str:
        text = escape(
            self._text(min_words, max_words, "." if self._chance(0.7) else "")
        )
        return f"<p>{text}</p>" if self._chance(0.6) else f"<div>{text}</div>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{escape(self._text(1, max_words))}</a>'

    def _links(self, max_words: int = 3) -> str:
        if self._chance(0.3):
            return " | ".join(
                self._link(max_words) for _ in range(self._random.randint(2, 6))
            )
        return f"<ul>{self._several(2, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _caption(self) -> str:
        level = self._random.randint(2, 4)
        return (
            f"<h{level}>{escape(self._text(1, 4))}</h{level}>"
            if self._chance(0.6)
            else ""
        )

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "p"])
        site_name = escape(self._text(1, 4))
        title = f"<{tag}>{self._link() if self._chance(0.5) else site_name}</{tag}>"
        tagline = self._filler(3, 14) if self._chance(0.4) else ""
        return self._part(
            "header", title + tagline + self._some(0.3, self._menu), marked=tag == "h1"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        return self._part("notice", self._filler(8, 60) + self._some(0.5, self._link))

    def _advert(self, marked: bool = False) -> str:
        text = (
            self._filler(3, 40) if self._chance(0.5) else escape(self._text(3, 25, "."))
        )
        return self._part("advert", text, marked=marked)

    def _form(self, marked: bool = False) -> str:
        fields = (
            f"{self._filler(3, 30)}<label>{escape(self._text(1, 3))}</label><input>"
        )
        return self._part("form", self._caption() + fields, marked=marked)

    def _sidebar(self, marked: bool = False) -> str:
        description = self._several(0, 2, lambda: self._filler(8, 70))
        return self._part(
            "sidebar", self._caption() + description + self._links(9), marked=marked
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            tag = self._random.choice(["div", "div", "li", "article"])
            author = self._some(0.5, lambda: self._filler(1, 4))
            return f"<{tag}>{author}{self._filler(5, 150)}</{tag}>"

        return self._part(
            "comments",
            self._caption() + self._several(1, 6, build_comment),
            marked=True,
        )

    def _footer(self, marked: bool = False) -> str:
        notice = f"{'© ' * self._chance(0.7)}{escape(self._text(3, 30, '.'))}"
        notice = f"<p>{notice}</p>" if self._chance(0.5) else notice
        return self._part("footer", self._some(0.4, self._menu) + notice, marked=marked)

    def _kept(self, tag: str, min_words: int, max_words: int, suffix: str = "") -> str:
        """Append a random block to ``article`` and return its HTML, occasionally with a link."""
        self.article.append(
            self._text(
                min_words, max_words, suffix if self._chance(0.9) else ""
            ).strip()
        )
        first, *rest = map(escape, self.article[-1].split())
        first_html = (
            f'<a href="/">{first}</a>' if len(rest) > 3 and self._chance(0.2) else first
        )
        return f"<{tag}>{' '.join([first_html, *rest])}</{tag}>"

    def _passage(self, paragraph_tag: str) -> str:
        match self._random.randrange(24):
            case 0 | 1:
                return self._kept(self._random.choice(["h2", "h3", "h4"]), 1, 10)
            case 2:
                tag = self._random.choice(["ul", "ol"])
                return f"<{tag}>{self._several(2, 5, lambda: self._kept('li', 1, 30))}</{tag}>"
            case 3:
                return f"<blockquote>{self._kept('p', 5, 60, '.')}</blockquote>"
            case 4:
                return self._kept(
                    self._random.choice(["pre", "blockquote", "dd"]), 3, 60
                )
            case 5:
                return f"<table><tr>{self._several(2, 5, lambda: self._kept('td', 1, 8))}</table>"
            case 6:
                return f"<figure><img>{self._kept('figcaption', 2, 15)}</figure>"
            case 7 | 8:
                return self._random.choice([self._advert, self._sidebar, self._form])(
                    marked=True
                )
        return self._kept(paragraph_tag, 1 if self._chance(0.3) else 15, 200, ".")

    def _story(self) -> str:
        paragraph_tag = "div" if self._chance(0.15) else "p"
        title = self._some(
            0.9, lambda: self._kept("h1" if self._chance(0.85) else "h2", 1, 14)
        )
        if self._naming == "tags" and self._chance(0.25):
            title = f"<header>{title}</header>"
        body = self._kept(paragraph_tag, 12, 200, ".")
        for _ in range(self._random.choice([0, 1, 1, 2])):
            passages = self._several(1, 6, lambda: self._passage(paragraph_tag))
            body += f"<section>{passages}</section>" if self._chance(0.15) else passages
        boilerplate = self._some(
            0.15, lambda: self._footer(marked=True), self._comments
        )
        article_html = title + self._nested(body) + boilerplate
        omit_wrapper = self._naming == "none" and self._chance(0.3)
        return article_html if omit_wrapper else self._part("article", article_html)
