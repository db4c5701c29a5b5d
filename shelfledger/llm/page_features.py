"""Features for the content extraction model, based on each block's ancestors, text and surrounding blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from shelfledger.llm.crf import Item
from shelfledger.llm.page_blocks import Block, Element

# Transition types between consecutive blocks: same container, another container with the same hints, or neither.
SAME_CONTAINER, SAME_REGION, OTHER_REGION = LINK_KINDS = range(3)

CONTENT_HINTS = frozenset({"article", "main"})
_BOILERPLATE_HINTS = frozenset(
    {"advert", "comments", "form", "menu", "notice", "sidebar"}
)
# Tags that structure body text. A block's container is its nearest ancestor with any other tag.
TEXT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul"
    " table tbody td tfoot th thead tr".split()
)
# Allowlist of ancestor tags used as features, since a page can contain arbitrary custom tags.
_KNOWN_TAGS = TEXT_TAGS | {
    "address",
    "article",
    "aside",
    "div",
    "footer",
    "form",
    "header",
    "main",
    "nav",
    "section",
}
# Common boilerplate phrases.
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|subscribe|sign in|log in|advertisement|sponsored"
)
_MAX_BOILERPLATE_LENGTH = 300


class Ancestry(NamedTuple):
    """The tags and hints of an element and all its ancestors."""

    tags: frozenset[str]
    hints: frozenset[str]
    nearest_hint: str | None
    container: Element

    @property
    def is_furniture(self) -> bool:
        """Whether the element or any ancestor has a boilerplate (non-content) hint."""
        return not self.hints <= CONTENT_HINTS


def trace_ancestry(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> dict[Element, Ancestry]:
    """Compute the ancestry of every element in a page."""
    root = elements[0]
    non_link_lengths = _sum_by_subtree(
        elements, ((block.element, _non_link_length(block)) for block in blocks)
    )
    headline_counts = _sum_by_subtree(
        elements, ((block.element, 1) for block in blocks if block.element.tag == "h1")
    )
    layout_cells = {
        element.parent
        for element in elements[1:]
        if element.parent.tag == "td" and not element.silent
    }
    ancestries = {root: Ancestry(frozenset(), frozenset(), None, root)}
    for element in elements[1:]:
        tags, hints, nearest_hint, container = ancestries[element.parent]
        # A form, "sidebar-layout" or "comments-open" containing the headline and most of the text is just a wrapper.
        is_wrapper = (
            element.hint in _BOILERPLATE_HINTS
            and headline_counts[element]
            and 2 * non_link_lengths[element] > non_link_lengths[root]
        )
        if element.hint and not is_wrapper:
            hints = hints | {element.hint}
            nearest_hint = element.hint
        # A header inside the content holds the article's own headline.
        if (
            element.tag in ("h1", "h2")
            and nearest_hint == "header"
            and hints & CONTENT_HINTS
        ):
            hints, nearest_hint = hints - {"header"}, min(hints & CONTENT_HINTS)
        if element.tag not in TEXT_TAGS or element in layout_cells:
            container = element
        if element.tag in _KNOWN_TAGS and element.tag not in tags:
            tags = tags | {element.tag}
        ancestries[element] = Ancestry(tags, hints, nearest_hint, container)
    return ancestries


def extract_block_features(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> list[Item]:
    """Return one CRF sequence item for each block in a page."""
    ancestries = trace_ancestry(blocks, elements)
    candidate_blocks = [
        block for block in blocks if not ancestries[block.element].is_furniture
    ]
    page_hints = frozenset().union(
        *(ancestries[block.element].hints for block in candidate_blocks)
    )
    content_hint = (
        "article"
        if "article" in page_hints
        else "main" if "main" in page_hints else None
    )
    densest_subtree = _find_densest_subtree(candidate_blocks, elements, ancestries)
    text_lengths = Counter()
    link_lengths = Counter()
    headline_containers = set()
    for block in blocks:
        container = ancestries[block.element].container
        text_lengths[container] += len(block.text)
        link_lengths[container] += block.linked
        if block.element.tag == "h1":
            headline_containers.add(container)

    items, previous = [], None
    for block in blocks:
        ancestry = ancestries[block.element]
        tags, hints, nearest_hint, container = ancestry
        zone = _classify_zone(ancestry, content_hint)
        base_features = [
            *_extract_text_features(block),
            f"tag={block.element.tag}",
            f"core={block.element in densest_subtree}",
            f"beside_headline={container in headline_containers}",
            f"container_length={text_lengths[container].bit_length() // 2}",
            f"container_links={4 * link_lengths[container] // text_lengths[container]}",
        ]
        # Cross the features with the scope so they get different weights with and without markup hints.
        scope = zone if zone == "furniture" else f"{zone} {content_hint}"
        features = [f"zone={zone}", f"scope={scope}", f"nearest={nearest_hint}"]
        features += [f"{scope}: {feature}" for feature in base_features]
        features += [f"in={tag}" for tag in sorted(tags)] + [
            f"under={hint}" for hint in sorted(hints)
        ]
        items.append(Item(features, _classify_transition(previous, ancestry)))
        previous = ancestry
    return items


def _classify_zone(ancestry: Ancestry, content_hint: str | None) -> str:
    """Return a block's zone, given the hint that marks the page's main content, if any."""
    if ancestry.is_furniture:
        return "furniture"
    if content_hint is None:
        return "open"
    return "inside" if content_hint in ancestry.hints else "outside"


def _extract_text_features(block: Block) -> list[str]:
    text = block.text
    features = [
        f"words={min((text.count(' ') + 1).bit_length(), 7)}",
        f"links={-(-3 * block.linked // len(text))}",
        f"sentence={text[-1] in '.!?…。'}",
    ]
    if len(text) < _MAX_BOILERPLATE_LENGTH and _BOILERPLATE_PATTERN.search(
        text.lower()
    ):
        features.append("small_print")
    return features


def _classify_transition(previous: Ancestry | None, current: Ancestry) -> int:
    if previous is None or previous.hints != current.hints:
        return OTHER_REGION
    return SAME_CONTAINER if previous.container is current.container else SAME_REGION


def _find_densest_subtree(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    ancestries: dict[Element, Ancestry],
) -> set[Element]:
    """Return the container with the most non-link text in it or one level below, and all its descendants."""
    density: Counter[Element] = Counter()
    for block in blocks:
        container = ancestries[block.element].container
        density[container] += _non_link_length(block)
        if container.parent:
            # A container that holds text directly acts as a paragraph, so give its parent more weight.
            density[container.parent] += _non_link_length(block) * (
                0.9 if container is block.element else 0.5
            )
    subtree = {element for element, _ in density.most_common(1)}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _non_link_length(block: Block) -> int:
    return len(block.text) - block.linked


def _sum_by_subtree(
    elements: Sequence[Element], values: Iterable[tuple[Element, int]]
) -> dict[Element, int]:
    """Sum the values over each element and its descendants."""
    totals = dict.fromkeys(elements, 0)
    for element, value in values:
        totals[element] += value
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals
