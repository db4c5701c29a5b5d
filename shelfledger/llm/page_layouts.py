"""Synthetic labelled pages in common web layouts, used to help the extraction model generalize.

A crawl's own labelled pages often come from a few templates. These pages add semantic markup, `div`
elements with and without class names, and layout tables, with all common types of boilerplate. The
text is random filler, since the model only uses its length, links and punctuation.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from shelfledger.llm.page_blocks import HINT_WORDS

# The semantic HTML tag for each page section that has one.
SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "article": "article",
    "main": "main",
}

# Markup styles and their sampling weights.
STYLE_WEIGHTS = {
    "semantic": 4,
    "named": 4,
    "partly named": 2,
    "nameless": 2,
    "table": 1,
}


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` pairs of page HTML and main text. The main text has one block per line."""
    return [
        _PageBuilder(random.Random(f"{seed} {index}")).build() for index in range(count)
    ]


class _PageBuilder:
    """Builds one random page and records its article blocks as ground truth."""

    def __init__(self, rng: random.Random):
        self._chance = rng
        self._style = rng.choices(list(STYLE_WEIGHTS), list(STYLE_WEIGHTS.values()))[0]
        self._main_blocks: list[str] = []

    def build(self) -> tuple[str, str]:
        top = self._some(
            self._notice, self._header, self._menu, self._advert, self._form
        )
        main_column = self._some(self._menu, self._advert, share=0.2) + self._article()
        main_column += self._some(
            self._comments, self._sidebar, self._advert, self._form, share=0.35
        )
        columns = [
            self._part("main", main_column) if self._often(0.5) else main_column,
            self._some(self._sidebar),
        ]
        self._chance.shuffle(columns)
        layout = (
            "<table><tr><td>{}</td><td>{}</td></tr></table>"
            if self._often(0.1)
            else "{}{}"
        )
        body = (
            top
            + layout.format(*columns)
            + self._some(self._footer, share=0.9)
            + self._some(self._notice, share=0.2)
        )
        body = f"<table>{body}</table>" if self._style == "table" else body
        wrapper = self._chance.choice(
            ["{}", "{}", "<div>{}</div>", "<div><div>{}</div></div>"]
        )
        return f"<html><body>{wrapper.format(body)}</body></html>", "\n".join(
            self._main_blocks
        )

    def _article(self) -> str:
        headline = self._main("h1", 2, 12, stop=0.2) if self._often(0.85) else ""
        paragraph_tag = "p" if self._often(0.85) else "div"
        sections = [
            self._section(paragraph_tag)
            for _ in range(self._chance.choice([1, 1, 1, 2, 3]))
        ]
        wrapper = self._chance.choice(
            ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        inner_html = "".join(wrapper.format(section) for section in sections)
        if self._style in ("semantic", "named"):
            inner_html += self._some(
                self._footer, self._comments, self._sidebar, share=0.15
            )
        return self._part(
            self._chance.choice(["article", "article", "article", "main"]),
            headline + inner_html,
        )

    def _section(self, paragraph_tag: str) -> str:
        def build_paragraph() -> str:
            return self._main(
                paragraph_tag,
                *self._chance.choice([(1, 8), (8, 40), (20, 120), (20, 120)]),
                stop=0.85,
            )

        def build_row() -> str:
            return f"<tr>{self._several(lambda: self._main('td', 1, 4, stop=0.1), 2, 3)}</tr>"

        other_builders = [
            lambda: self._main(self._chance.choice(["h2", "h3"]), 1, 8, stop=0.2),
            lambda: f"<ul>{self._several(lambda: self._main('li', 1, 15, stop=0.4), 2, 5)}</ul>",
            lambda: f"<ol>{self._several(lambda: self._main('li', 1, 15, stop=0.4), 2, 4)}</ol>",
            lambda: f"<blockquote>{self._main('p', 4, 40)}</blockquote>",
            lambda: f"<figure><img src=x>{self._main('figcaption', 2, 12)}</figure>",
            lambda: f"<table>{self._several(build_row, 1, 3)}</table>",
            lambda: self._main(
                self._chance.choice(["pre", "blockquote"]), 3, 40, stop=0.3
            ),
        ]
        if self._style in ("semantic", "named"):
            other_builders += [
                self._advert,
                self._chance.choice(
                    [self._sidebar, self._form, self._notice, self._menu]
                ),
            ]
        count = self._chance.randrange(9)
        builders = [
            build_paragraph if self._often(0.7) else self._chance.choice(other_builders)
            for _ in range(count)
        ]
        return "".join(builder() for builder in [build_paragraph, *builders])

    def _main(self, tag: str, min_words: int, max_words: int, stop: float = 0.7) -> str:
        words = self._text(min_words, max_words, stop).split()
        self._main_blocks.append(" ".join(words))
        if self._often(0.25):
            link_start = self._chance.randrange(len(words))
            link_span = slice(link_start, link_start + self._chance.randint(1, 8))
            words[link_span] = [f"<a href=x>{' '.join(words[link_span])}</a>"]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _header(self) -> str:
        title_template = self._chance.choice(
            [
                "<h1><a href=x>{}</a></h1>",
                "<h1>{}</h1>",
                "<div>{}</div>",
                "<a href=x>{}</a>",
            ]
        )
        tagline = f"<p>{self._text(3, 14)}</p>" if self._often(0.5) else ""
        return self._part(
            "header",
            title_template.format(self._text(1, 3, 0))
            + tagline
            + self._some(self._menu),
        )

    def _footer(self) -> str:
        legal_notice = self._loose(
            self._chance.choice(["© ", "All rights reserved. ", ""]) + self._text(2, 35)
        )
        return self._part(
            "footer", self._some(lambda: self._links(1, 3)) + legal_notice
        )

    def _sidebar(self) -> str:
        heading = f"<h3>{self._text(1, 3, 0)}</h3>" if self._often(0.7) else ""
        card = "<article><p>{}</p></article>" if self._style == "semantic" else "{}"
        teaser = self._chance.choice(["<p>{}</p>", card])
        teasers = (
            self._several(lambda: teaser.format(self._text(6, 45)), 0, 2)
            if self._often(0.5)
            else ""
        )
        return self._part(
            "sidebar",
            heading + teasers + self._some(lambda: self._links(2, 9), share=0.8),
        )

    def _advert(self) -> str:
        text = self._chance.choice(
            ["{}", "{}", "<a href=x>{}</a>", "Sponsored: {}"]
        ).format(self._text(2, 30))
        return self._part("advert", self._loose(text))

    def _notice(self) -> str:
        template = self._chance.choice(
            ["We use cookies. {}", "{} <a href=x>Privacy policy</a>", "{}"]
        )
        return self._part("notice", self._loose(template.format(self._text(5, 40))))

    def _form(self) -> str:
        prompt = self._loose(
            self._chance.choice(["Subscribe ", "Sign in ", ""]) + self._text(1, 20, 0.4)
        )
        return self._part("form", f"{prompt}<input name=x><button>Send</button>")

    def _comments(self) -> str:
        tag = self._chance.choice(
            ["div", "li", "article" if self._style == "semantic" else "div"]
        )
        author = self._chance.choice(
            ["<div><a href=x>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        body = (
            "<div class=content><p>{}</p></div>"
            if self._style == "named" and self._often(0.3)
            else "<p>{}</p>"
        )

        def build_comment() -> str:
            return f"<{tag}>{author.format(self._text(1, 3, 0))}{body.format(self._text(3, 70))}</{tag}>"

        heading = f"<h3>{self._text(1, 3, 0)}</h3>" if self._often(0.6) else ""
        return self._part("comments", heading + self._several(build_comment, 1, 5))

    def _links(self, min_words: int, max_words: int) -> str:
        wrapper, item = self._chance.choice(
            [("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("{}", "<div>{}</div>")]
        )
        return wrapper.format(
            self._several(
                lambda: item.format(
                    f"<a href=x>{self._text(min_words, max_words, 0.1)}</a>"
                ),
                2,
                7,
            )
        )

    def _part(self, hint: str, inner_html: str) -> str:
        """Wrap a page section in an element that matches this page's markup style."""
        if self._style == "semantic" and hint in SEMANTIC_TAGS:
            return f"<{SEMANTIC_TAGS[hint]}>{inner_html}</{SEMANTIC_TAGS[hint]}>"
        if self._style == "table":
            return f"<tr><td>{inner_html}</td></tr>"
        if self._style == "nameless" or (
            self._style == "partly named" and self._often(0.5)
        ):
            return f"<div>{inner_html}</div>"
        tag = "section" if self._often(0.15) else "div"
        return f"<{tag} class={self._chance.choice(HINT_WORDS[hint].split())}>{inner_html}</{tag}>"

    def _loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self._often(0.5) else text

    def _text(self, min_words: int, max_words: int, stop: float = 0.7) -> str:
        words = self._chance.randbytes(
            3 * self._chance.randint(min_words, max_words)
        ).hex(" ", 3)
        return f"{words}." if self._often(stop) else words

    def _some(self, *builders: Callable[[], str], share: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self._often(share))

    def _several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _often(self, share: float) -> bool:
        return self._chance.random() < share
