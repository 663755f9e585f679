"""Generate labelled synthetic pages from common layouts to train the extractor where a corpus has no labels."""

import random
import string
from collections.abc import Callable

from tastemap.llm.block_features import BOILERPLATE_PHRASES

# Opening tags, grouped by page section.
_MAIN_TAGS = (
    "article",
    "article",
    "main",
    'div role="main"',
    'div class="post"',
    'div id="content"',
    "div",
    "div",
)
_HEADER_TAGS = ("header", 'div id="header"', 'div class="masthead"', "div")
_MENU_TAGS = ("nav", 'div class="menu"', 'div role="navigation"', "div")
_SIDEBAR_TAGS = (
    "aside",
    'div class="sidebar"',
    'section class="widget"',
    "div",
    "section",
)
_INLINE_BOILERPLATE_TAGS = (
    "aside",
    "form",
    'div class="ad"',
    'div class="share"',
    'p class="notice"',
    'div id="cookie-banner"',
)
_COMMENT_TAGS = ('section id="comments"', 'div class="comment-list"', "div", "div")
_FOOTER_TAGS = ("footer", 'div class="site-footer"', "div")


def generate_synthetic_pages(
    n_pages: int = 600, seed: int = 0
) -> list[tuple[str, str]]:
    """Return (HTML, main text) pairs. Words are random letters, so a model can only learn structural features."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(5000)
    ]
    return [_PageGenerator(rng, vocabulary).page() for _ in range(n_pages)]


def _wrap_in_tag(tag: str, *contents: str) -> str:
    return f"<{tag}>{''.join(contents)}</{tag.split()[0]}>"


class _PageGenerator:
    """Generates one random page section by section, recording its main content text in ``main_blocks``."""

    def __init__(self, rng: random.Random, vocabulary: list[str]):
        self.chance = rng
        self.words = vocabulary
        self.main_blocks = []
        self.has_article_tag = False

    def page(self) -> tuple[str, str]:
        if self.chance.random() < 0.12:
            return self.plain_page()
        leading_html = self.some(0.6, self.top, self.menu, self.insert)
        leading_html += self.some(0.25, self.links, self.blurb, self.notice, self.side)
        main_html = self.some(0.93, self.article) + self.some(0.4, self.comments)
        if self.main_blocks and self.chance.random() < 0.3:
            main_html = _wrap_in_tag(
                self.chance.choice(("main", "div", 'div id="main"')),
                main_html,
                self.some(0.3, self.side),
            )
        trailing_html = self.some(
            0.35, self.side, self.insert, self.blurb, self.teasers
        ) + self.some(0.8, self.bottom)
        return _wrap_in_tag(
            "body", leading_html, main_html, trailing_html
        ), "\n\n".join(self.main_blocks)

    def plain_page(self) -> tuple[str, str]:
        text = self.prose()
        return (
            self.some(0.3, self.menu)
            + _wrap_in_tag(self.chance.choice(("body", "div", "p")), text),
            text,
        )

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder() for builder in builders if self.chance.random() < probability
        )

    def several(self, builder: Callable[[], str], max_count: int) -> str:
        return "".join(builder() for _ in range(self.chance.randint(1, max_count)))

    def phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.chance.choices(self.words, k=self.chance.randint(min_words, max_words))
        ).capitalize()

    def prose(self, max_words: int = 90) -> str:
        return self.phrase(
            1, self.chance.choice((8, max_words, max_words))
        ) + self.chance.choice((".", ".", ".", "?", ""))

    def link(self, max_words: int = 3) -> str:
        return _wrap_in_tag('a href="/"', self.phrase(1, max_words))

    def links(self, max_words: int = 3) -> str:
        if self.chance.random() < 0.3:
            return " | ".join(self.link(max_words) for _ in range(4))
        return _wrap_in_tag(
            "ul", self.several(lambda: _wrap_in_tag("li", self.link(max_words)), 5)
        )

    def kept(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        if self.chance.random() < 0.15:
            first_word, space, rest = text.partition(" ")
            text = _wrap_in_tag('a href="/"', first_word) + space + rest
        return _wrap_in_tag(tag, text)

    def article(self) -> str:
        tag = self.chance.choice(_MAIN_TAGS)
        self.has_article_tag = tag == "article"
        title = self.some(
            0.9,
            lambda: self.kept(
                self.chance.choice(("h1", "h1", "h2")), self.phrase(1, 10)
            ),
        )
        if tag != "div" and self.chance.random() < 0.25:
            title = _wrap_in_tag("header", title, _wrap_in_tag("p", self.phrase(3, 6)))
        paragraph_tag = self.chance.choice(("p", "p", "p", "p", "div"))
        first_paragraph = self.kept(
            paragraph_tag, self.phrase(40, 90) + "." if tag == "div" else self.prose()
        )
        body = first_paragraph + self.several(
            lambda: self.article_part(paragraph_tag), 8
        )
        if self.chance.random() < 0.25:
            body = _wrap_in_tag(self.chance.choice(("div", "section")), body)
        if self.has_article_tag and self.chance.random() < 0.3:
            body += _wrap_in_tag(
                "div", self.several(lambda: self.article_part(paragraph_tag), 3)
            )
        omit_wrapper = (
            tag == "div" and paragraph_tag == "p" and self.chance.random() < 0.3
        )
        return title + body if omit_wrapper else _wrap_in_tag(tag, title, body)

    def article_part(self, paragraph_tag: str) -> str:
        def build_list_item() -> str:
            return self.kept("li", self.prose(15))

        def build_table_row() -> str:
            return _wrap_in_tag(
                "tr", self.several(lambda: self.kept("td", self.phrase(1, 4)), 3)
            )

        builder_weights = {
            lambda: self.kept(paragraph_tag, self.prose()): 12,
            lambda: self.kept("h2", self.phrase(1, 7))
            + self.kept(paragraph_tag, self.prose()): 3,
            lambda: _wrap_in_tag(
                self.chance.choice(("ul", "ol")), self.several(build_list_item, 4)
            ): 2,
            lambda: _wrap_in_tag("blockquote", self.kept("p", self.prose(40))): 1,
            lambda: self.kept(
                self.chance.choice(("pre", "figcaption", "dd")), self.phrase(2, 20)
            ): 1,
            lambda: _wrap_in_tag("table", self.several(build_table_row, 3)): 1,
            lambda: self.kept(
                "p", f"{self.prose(20)} {self.chance.choice(BOILERPLATE_PHRASES)}."
            ): 0.5,
            self.notice: 0.5,
            self.insert: 2,
        }
        return self.chance.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def top(self) -> str:
        site_name = _wrap_in_tag(
            self.chance.choice(("h1", "div")),
            self.chance.choice((self.link(), self.phrase(1, 3))),
        )
        return _wrap_in_tag(self.chance.choice(_HEADER_TAGS), site_name, self.links())

    def menu(self) -> str:
        return _wrap_in_tag(self.chance.choice(_MENU_TAGS), self.links())

    def side(self) -> str:
        contents = self.some(
            0.7, lambda: _wrap_in_tag("p", self.prose(50)), lambda: self.links(8)
        )
        return _wrap_in_tag(
            self.chance.choice(_SIDEBAR_TAGS),
            _wrap_in_tag("h3", self.phrase(1, 3)),
            contents,
        )

    def insert(self) -> str:
        tag = self.chance.choice(_INLINE_BOILERPLATE_TAGS)
        text = self.prose(60)
        return _wrap_in_tag(
            tag,
            (
                text
                if tag.startswith("p ") or self.chance.random() < 0.5
                else _wrap_in_tag("p", text)
            ),
        )

    def blurb(self) -> str:
        return _wrap_in_tag("div", self.prose(25), self.some(0.4, self.link))

    def notice(self) -> str:
        return _wrap_in_tag(
            "div",
            self.chance.choice(BOILERPLATE_PHRASES),
            " ",
            self.some(0.6, lambda: self.prose(20)),
        )

    def teasers(self) -> str:
        def build_teaser() -> str:
            return _wrap_in_tag(
                "article",
                _wrap_in_tag("h3", self.link(8)),
                _wrap_in_tag("p", self.prose(25)),
            )

        return _wrap_in_tag(
            "div" if self.has_article_tag else 'div class="related"',
            self.several(build_teaser, 3),
        )

    def comments(self) -> str:
        tag = self.chance.choice(
            _COMMENT_TAGS if self.main_blocks else _COMMENT_TAGS[:2]
        )

        def build_comment() -> str:
            inner_tag = (
                "div" if tag == "div" else self.chance.choice(("div", "article", "li"))
            )
            return _wrap_in_tag(
                inner_tag,
                _wrap_in_tag("div", self.phrase(1, 4)),
                _wrap_in_tag("p", self.prose(70 if tag == "div" else 120)),
            )

        return _wrap_in_tag(
            tag, _wrap_in_tag("h3", self.phrase(1, 2)), self.several(build_comment, 3)
        )

    def bottom(self) -> str:
        notice = self.chance.choice(("© ", "")) + self.prose(15)
        notice = self.chance.choice((notice, _wrap_in_tag("p", notice)))
        return _wrap_in_tag(
            self.chance.choice(_FOOTER_TAGS),
            notice,
            self.some(0.5, lambda: _wrap_in_tag("div", self.links())),
        )
