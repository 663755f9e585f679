"""Split an HTML page into leaf text blocks, annotated with context inherited from their DOM ancestors."""

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by semantic role, following the HTML standard.
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
MAIN_TAGS = frozenset({"article", "main"})
_PERIPHERAL_TAGS = frozenset({"aside", "dialog", "footer"})
_BOILERPLATE_TAGS = _PERIPHERAL_TAGS | {"form", "header", "menu", "nav", "search"}
_BLOCK_TAGS = frozenset(
    """address blockquote caption center dd details div dl dt fieldset figcaption figure hgroup hr legend li ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
).union(HEADINGS, MAIN_TAGS, _BOILERPLATE_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Each start tag implicitly closes these open elements, unless another block element is in between.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": _CELL_TAGS | {"tr"},
}

# Keywords in a class, id or role that commonly indicate an element's purpose.
_BOILERPLATE_WORD_PATTERN = re.compile(
    r"""ads?|ad(?:vert|sby|sense|slot|box|unit).*|alert|banner|bottom|breadcrumbs?|byline|comment(?:s|list|form)?
    |complementary|consent|contentinfo|cookies?|copyright|dialog|disclaimer|disqus|foot|footer|gdpr|header|legal|login
    |masthead|menu.*|modal|nav|nav(?:bar|igation)|newsletter|notice|pager|pagination|popup|promo.*|recommended|related
    |repl(?:y|ies)|respond|search|share|sharing|side|sidebar|signup|social|sponsor.*|subscribe|tags|toolbar|topbar
    |topnav|trending|widget""",
    re.VERBOSE,
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_MODIFIER_WORDS = frozenset(
    "align border category closed disabled enabled has is margin no open padding tag with".split()
)
_MIN_WRAPPED_CHARS = 200
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element and its inherited context.

    ``names`` holds its identifiers (class, id, role, etc.), and ``tags`` its own and its ancestors' tags.
    ``block`` and ``article`` are the nearest elements of those types, and ``furniture`` is the nearest
    boilerplate element, such as a menu or ad. ``hint`` is the nearest content hint: "content", "header",
    "furniture" (boilerplate) or "none". The element spans the page's blocks in ``[first, stop)``.
    """

    tag: str
    parent: "Element | None" = None
    names: tuple[str, ...] = ()
    tags: frozenset[str] = frozenset()
    block: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    hint: str = "none"
    is_hidden: bool = False
    first: int = 0
    stop: int = sys.maxsize


@dataclass(slots=True)
class Block:
    """Text delimited by block elements or blank lines. ``element`` is the nearest enclosing block element."""

    text: str
    element: Element
    n_link_chars: int
    furniture: Element | None

    @property
    def n_plain_chars(self) -> int:
        return len(self.text) - self.n_link_chars

    @property
    def is_headline(self) -> bool:
        """Whether the block is a heading in the header of an article."""
        header = self.furniture
        if (
            header is None
            or header.hint != "header"
            or self.element.tag not in HEADINGS
        ):
            return False
        return header.parent.hint == "content" and header.parent.furniture is None


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements as a browser would, inferring commonly omitted end tags."""

    def __init__(self):
        super().__init__()
        self.open = Element("body")
        self.open.block = self.open
        self.n_open = Counter()
        self.blocks = []
        self.parts = []
        self.after_break = False

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and self.open.is_hidden == self.open.block.is_hidden:
            while (
                (open_tag := self.open.block.tag) == "p"
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
                or {tag, open_tag} <= HEADINGS
            ):
                self.handle_endtag(open_tag)
            self.end_block()
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br" and not self.open.is_hidden:
            if self.after_break:
                self.end_block()
            self.handle_data(" ")
            self.after_break = True
        if tag not in _VOID_TAGS:
            self.open = _create_child_element(
                self.open, tag, dict(attributes), len(self.blocks)
            )
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADINGS and self.open.block.tag in HEADINGS:
            tag = self.open.block.tag
        closed_tag = None
        while self.n_open[tag] and closed_tag != tag:
            closed_tag = self.open.tag
            if closed_tag in _BLOCK_TAGS and not self.open.is_hidden:
                self.end_block()
            self.n_open[closed_tag] -= 1
            self.open.stop, self.open = len(self.blocks), self.open.parent

    def handle_data(self, data: str) -> None:
        if not self.open.is_hidden:
            self.parts.append((data, self.open))
            self.after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...`` as a comment, as browsers do. The standard parser may raise an error on it."""
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        if text_elements := [element for data, element in self.parts if data.strip()]:
            text = " ".join("".join([data for data, _ in self.parts]).split())
            n_link_chars = sum(
                len(data.strip()) for data, element in self.parts if "a" in element.tags
            )
            boilerplate = (
                text_elements[0].furniture
                if all(element.furniture for element in text_elements)
                else None
            )
            self.blocks.append(
                Block(
                    text,
                    text_elements[0].block,
                    min(n_link_chars, len(text)),
                    boilerplate,
                )
            )
        self.parts = []


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    _unmark_false_boilerplate(parser.blocks)
    return parser.blocks


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None], block_index: int
) -> Element:
    # Treat a nested article as a comment on the enclosing article.
    is_comment = (
        tag == "article" and parent.article and block_index > parent.article.first
    )
    names = _get_element_names(tag, attributes)
    hint = "furniture" if is_comment else _infer_content_hint(tag, names)
    is_hidden = parent.is_hidden or tag in _NON_TEXT_TAGS or "hidden" in attributes
    is_hidden = is_hidden or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    is_tracked = tag in _BLOCK_TAGS or (tag == "a" and "href" in attributes)
    tags = (
        parent.tags | {"main" if attributes.get("role") == "main" else tag}
        if is_tracked
        else parent.tags
    )
    child = Element(
        tag,
        parent,
        names,
        tags,
        hint=hint or parent.hint,
        is_hidden=is_hidden,
        first=block_index,
    )
    child.block = child if tag in _BLOCK_TAGS else parent.block
    child.article = child if tag == "article" else parent.article
    child.furniture = child if hint in ("furniture", "header") else parent.furniture
    return child


def _get_element_names(tag: str, attributes: dict[str, str | None]) -> tuple[str, ...]:
    """Return the class, id, role and itemprop values, plus any single-word aria-label or custom element tag."""
    names = " ".join(
        [attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")]
    ).split()
    if (label := attributes.get("aria-label") or "").isalpha():
        names.append(label)
    return (*names, tag) if "-" in tag else tuple(names)


def _infer_content_hint(tag: str, names: tuple[str, ...]) -> str | None:
    """Infer an element's content hint from its own tag and names.

    Names on headings and modifiers such as 'has-sidebar' are ignored because they describe something else.
    An unambiguous content name such as 'article-body' takes precedence over all other names.
    """
    tokenized_names = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        for name in names
        if tag not in HEADINGS
    )
    relevant_names = [
        name for name in tokenized_names if _MODIFIER_WORDS.isdisjoint(name)
    ]
    words = set().union(
        *(
            [
                name
                for name in relevant_names
                if len(name) > 1 and name <= _CONTENT_WORDS
            ]
            or relevant_names
        )
    )
    boilerplate_words = set(filter(_BOILERPLATE_WORD_PATTERN.fullmatch, words)) | (
        {tag} & _BOILERPLATE_TAGS
    )
    if boilerplate_words and tag != "main":
        return "header" if boilerplate_words == {"header"} else "furniture"
    return "content" if tag in MAIN_TAGS or words & _CONTENT_WORDS else None


def _unmark_false_boilerplate(blocks: list[Block]) -> None:
    """Clear the boilerplate marker from misclassified main content, in place.

    Some sites wrap the whole page in a form, a 'sidebar-layout' or a row of 'widgets', or leave a menu
    unclosed. Group boilerplate by tag and names, and unmark groups containing the title and most of the
    text. Skip pages that already have an article title outside boilerplate.
    """
    if any(
        block.furniture is None and block.element.tag == "h1" and block.element.article
        for block in blocks
    ):
        return
    group_keys = [
        block.furniture and (block.furniture.tag, block.furniture.names)
        for block in blocks
    ]
    n_chars, min_chars = Counter(), {}
    for block, key in zip(blocks, group_keys):
        n_chars[key] += block.n_plain_chars
        if key and _is_title_or_main(block):
            min_chars[key] = 0 if block.element.tags & MAIN_TAGS else _MIN_WRAPPED_CHARS
    for block, key in zip(blocks, group_keys):
        if key in min_chars and n_chars[key] > max(min_chars[key], 2 * n_chars[None]):
            block.furniture = None


def _is_title_or_main(block: Block) -> bool:
    """Return whether the block is the page title or main content, which real boilerplate does not contain."""
    element = block.element
    boilerplate = block.furniture
    if element.tags & _PERIPHERAL_TAGS:
        return False
    if "main" in element.tags - boilerplate.tags:
        return True
    may_be_site_name = boilerplate.hint == "header" or boilerplate.tag in (
        "header",
        "nav",
    )
    return element.tag == "h1" and (element.hint == "content" or not may_be_site_name)
