"""Extract ancestor, text and position features from HTML blocks for CRF labeling."""

import re
from collections import Counter
from collections.abc import Iterator

from tastemap.llm.crf import FeatureSequence
from tastemap.llm.html_blocks import HEADINGS, MAIN_TAGS, Block, Element

# Phrases that are common in short notices, ads and comment headers.
BOILERPLATE_PHRASES = (
    "advertisement",
    "all rights reserved",
    "cookies",
    "newsletter",
    "posted by",
    "privacy policy",
    "share this",
    "sign up",
    "sponsored",
    "subscribe",
    "©",
)
_MAX_BOILERPLATE_CHARS = 300
_CONTAINER_TAGS = frozenset({"div", "form", "td"})
_SUBHEADINGS = HEADINGS - {"h1"}
# Headings that end an article and start a trailing section, such as comments or related links.
_TRAILING_SECTION_PATTERN = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|replies|responses)(?: \(\d+\)|:)?|leave a (?:reply|comment)"
    r"|(?:related|popular|recent|more) (?:articles|links|posts|stories)",
    re.IGNORECASE,
)


def extract_block_features(blocks: list[Block]) -> FeatureSequence:
    """Return each block's ancestor tags and zone, plus its other features crossed with that zone.

    The edge type between blocks is 0 within a container, 1 between containers and 2 at a boilerplate boundary.
    """
    container_cache = {}
    containers = [_find_container(block.element, container_cache) for block in blocks]
    densest = _find_densest_container(blocks, containers) or Element("body")
    features, edge_types = [], []
    for index, (block, container, zone) in enumerate(
        zip(blocks, containers, _assign_zones(blocks))
    ):
        element, text = block.element, block.text
        if (
            densest in (container, element)
            or container.names
            and _are_matching_siblings(container, densest)
        ):
            position = "densest"
        else:
            position = (
                "nested"
                if densest.parent and densest.first <= index < densest.stop
                else "apart"
            )
        tag = "heading" if element.tag in _SUBHEADINGS else element.tag
        is_notice = len(text) <= _MAX_BOILERPLATE_CHARS and any(
            map(text.lower().__contains__, BOILERPLATE_PHRASES)
        )
        block_features = [
            f"place={position}",
            f"place={position},tag={tag}",
            f"notice={is_notice},tag={tag}",
            f"links={-(-4 * block.n_link_chars // len(text))}",
            f"length={min(len(text).bit_length(), 9)}",
            f"sentence={text[-1] in '.!?。'}",
        ]
        ancestor_features = (f"in={name}" for name in sorted(element.tags))
        # A content element may wrap more than the article, so its blocks share weights with unmarked blocks.
        zone_prefix = "unmarked" if zone == "content" else zone
        features.append(
            [
                f"zone={zone}",
                *ancestor_features,
                *(f"{zone_prefix}:{name}" for name in block_features),
            ]
        )
        is_boilerplate_boundary = block.furniture is not blocks[index - 1].furniture
        edge_types.append(
            2
            if is_boilerplate_boundary
            else int(container is not containers[index - 1])
        )
    return FeatureSequence(features, edge_types)


def get_marked_main_blocks(blocks: list[Block]) -> list[Block]:
    """Return the article and headline blocks, or an empty list if the page has no article element."""
    zones = list(_assign_zones(blocks))
    main_zones = ("article", "headline") if "article" in zones else ()
    return [block for block, zone in zip(blocks, zones) if zone in main_zones]


def _assign_zones(blocks: list[Block]) -> Iterator[str]:
    """Yield a zone label for each block, based on the most specific semantic markup on the page."""
    candidates = [block for block in blocks if block.furniture is None]
    article = _find_densest_container(
        blocks, [block.element.article for block in blocks]
    )
    has_main = any("main" in block.element.tags for block in candidates)
    has_content = any(block.element.hint == "content" for block in candidates)
    n_text_blocks = sum(
        block.n_plain_chars > block.n_link_chars for block in candidates
    )
    trailing_section_end = 0
    for index, block in enumerate(blocks):
        element = block.element
        if element.tag in _SUBHEADINGS and _TRAILING_SECTION_PATTERN.fullmatch(
            block.text
        ):
            trailing_section_end = max(trailing_section_end, element.parent.stop)
        is_article_title = (
            article
            and index == article.first - 1
            and element.tag == "h1"
            and "main" in element.tags
        )
        if block.is_headline or is_article_title:
            yield "headline"
        elif block.furniture or index < trailing_section_end:
            yield "furniture"
        elif article:
            yield (
                "article"
                if element.article and _are_matching_siblings(element.article, article)
                else "outside"
            )
        elif has_main:
            yield "content" if "main" in element.tags else "outside"
        else:
            yield (
                element.hint
                if has_content
                else "sole" if n_text_blocks == 1 else "unmarked"
            )


def _are_matching_siblings(left: Element, right: Element) -> bool:
    return (left.parent, left.tag, left.names) == (right.parent, right.tag, right.names)


def _find_container(element: Element, cache: dict[Element, Element]) -> Element:
    """Return the nearest ancestor container, skipping lists, nested sections and single-block wrappers."""
    visited = []
    while element not in cache:
        visited.append(element)
        element = (element.parent or element).block
        is_multi_block = (
            element.tag in _CONTAINER_TAGS and element.stop - element.first > 1
        )
        is_top_level_section = element.tag == "section" and element.parent.tag == "body"
        is_landmark = element.tag in MAIN_TAGS or element.furniture is element
        if (
            is_multi_block
            or is_top_level_section
            or is_landmark
            or element.parent is None
        ):
            break
    else:
        element = cache[element]
    cache.update(dict.fromkeys(visited, element))
    return element


def _find_densest_container(
    blocks: list[Block], containers: list[Element | None]
) -> Element | None:
    """Return the container with the most non-link text. Paragraphs count double, and an h1 triples the score."""
    scores, with_title = Counter(), set()
    for block, container in zip(blocks, containers):
        if container and block.furniture is None:
            scores[container] += block.n_plain_chars * (
                2 if block.element.tag == "p" else 1
            )
            if block.element.tag == "h1":
                with_title.add(container)
    return max(
        scores,
        key=lambda container: scores[container] * (3 if container in with_title else 1),
        default=None,
    )
