"""Select the wrapper slots that contain a page's article content.

Selection relies mainly on structure shared by a host's pages: constant text is template, link-heavy
slots are navigation, the element with the most text on average is the body, and repeated records
outside the body are comments or teasers. Tag and attribute heuristics handle the remaining cases,
such as ads with varying text, and are the only signal for a host with a single page.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from textmill.llm.html_tokens import HEADING_TAGS
from textmill.llm.wrappers import GROUP, TEXT, VARIABLE_MARKER, Node

BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
# Tag names and class, id or role keywords that indicate non-article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies foot footer form gdpr menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies respond share sharing side sidebar signup social sponsor sponsored subscribe widget".split()
)
# Boilerplate keywords that some sites also use on the container of the whole article.
CONTAINER_KEYWORDS = frozenset({"form", "side", "sidebar", "widget"})
HEADER_KEYWORDS = frozenset({"banner", "header", "masthead"})
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
STRUCTURED_CONTENT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure li ol table tbody thead tr ul".split()
)


class TextSlot(NamedTuple):
    """A wrapper text node with its ancestor elements and their tags, outermost first."""

    node: Node
    path: tuple[Node, ...]
    tags: tuple[str, ...]

    def container(self) -> Node:
        """Return the element that contains this text as a paragraph, list item or table cell."""
        depth = len(self.path) - 1
        if depth and (self.tags[depth] in PARAGRAPH_TAGS or self.path[depth].repeated):
            depth -= 1
        while self.tags[depth] in STRUCTURED_CONTENT_TAGS:
            depth -= 1
        return self.path[depth]

    def is_links(self) -> bool:
        """Return whether this slot is mostly link text across the host's pages."""
        return 2 * self.node.link_chars > self.node.chars

    def is_template(self) -> bool:
        """Return whether at least half of the host's pages share this text, across different articles.

        A plain paragraph or heading directly inside an ``article`` is never template text.
        """
        if self.tags[-2:-1] == ("article",) and self.path[-1].label in PARAGRAPH_TAGS:
            return False
        node = self.node
        return (
            node.wording != VARIABLE_MARKER
            and node.story == VARIABLE_MARKER
            and 2 * node.seen >= self.path[0].seen
        )

    def is_running_text(self) -> bool:
        """Return whether this slot is prose rather than a heading, links or template text."""
        return (
            HEADING_TAGS.isdisjoint(self.tags)
            and not self.is_links()
            and not self.is_template()
        )


def find_article_blocks(wrapper: Node) -> list[int]:
    """Return the article's text block ids, given a wrapper merged with one page of numbered blocks."""
    slots = [
        slot
        for slot in _select_content_slots(list(_iter_slots(wrapper, (), ())))
        if slot.node.blocks
    ]
    variable_slots = [slot for slot in slots if not slot.is_template()]
    tagged_slots = _select_article_tag_slots(variable_slots)
    candidates = [s for s in tagged_slots if not s.is_links()] or [
        s for s in variable_slots if not s.is_links()
    ]
    if not (candidates := candidates or tagged_slots):
        return []
    avg_chars = Counter[Node]()
    for slot in candidates:
        container = slot.container()
        avg_chars[container] += slot.node.chars / container.seen
    body = max(avg_chars, key=avg_chars.get)
    lead = next(slot for slot in candidates if slot.container() is body)
    headline = _find_headline(slots, lead, body)
    region = _find_article_region(lead, body, headline)
    selected = [
        s
        for s in slots
        if s is headline or (region in s.path and _is_article_content(s, lead, body))
    ]
    return sorted(block_id for slot in selected for block_id in slot.node.blocks)


def _iter_slots(
    node: Node, path: tuple[Node, ...], tags: tuple[str, ...]
) -> Iterator[TextSlot]:
    if node.label[0] != GROUP:
        path = (*path, node)
        tags = (*tags, node.label.partition(" ")[0])
    if tags[-1] in BOILERPLATE_TAGS:
        return
    for child in node.children:
        if child.label != TEXT:
            yield from _iter_slots(child, path, tags)
        else:
            yield TextSlot(child, path, tags)


def _select_content_slots(slots: list[TextSlot]) -> list[TextSlot]:
    """Return the slots outside boilerplate elements.

    ``h1`` and ``main`` elements and their ancestors are exempt from the boilerplate keywords. So is a
    form or container around the longest run of paragraphs, if no page of the host has prose elsewhere.
    """
    exempt_elements = {
        element
        for slot in slots
        for tag in ("h1", "main")
        if tag in slot.tags and slot.node.blocks
        for element in slot.path[: slot.tags.index(tag) + 1]
    }
    content = _remove_boilerplate(slots, exempt_elements)
    if any(map(TextSlot.is_running_text, content)):
        return content
    containers = {
        e
        for slot in slots
        for e in slot.path
        if BOILERPLATE_KEYWORDS & {*e.label.split()} <= CONTAINER_KEYWORDS
    }
    candidates = filter(
        TextSlot.is_running_text,
        _remove_boilerplate(slots, exempt_elements | containers),
    )
    paragraph_runs = [
        slot for slot in candidates if slot.tags[-1] == "p" and slot.path[-1].repeated
    ]
    longest = max(paragraph_runs, key=lambda slot: slot.node.chars, default=None)
    return (
        _remove_boilerplate(slots, exempt_elements.union(longest.path))
        if longest
        else content
    )


def _remove_boilerplate(
    slots: list[TextSlot], exempt_elements: set[Node]
) -> list[TextSlot]:
    def is_boilerplate(element: Node, slot: TextSlot) -> bool:
        words = element.label.split()
        in_header = not HEADER_KEYWORDS.isdisjoint(words) and HEADING_TAGS.isdisjoint(
            slot.tags
        )
        return in_header or (
            element not in exempt_elements
            and not BOILERPLATE_KEYWORDS.isdisjoint(words)
        )

    return [
        slot
        for slot in slots
        if not any(is_boilerplate(element, slot) for element in slot.path)
    ]


def _select_article_tag_slots(slots: list[TextSlot]) -> list[TextSlot]:
    """Return slots in ``article`` or ``main``, or none if they are outside the story (e.g. teasers)."""
    tagged_slots = [
        slot for slot in slots if "article" in slot.tags or "main" in slot.tags
    ]
    title = next(
        (s for s in slots if "h1" in s.tags and s.node.wording == VARIABLE_MARKER), None
    )
    if (
        not tagged_slots
        or title is None
        or any("h1" in slot.tags for slot in tagged_slots)
    ):
        return tagged_slots
    max_depth = max(_common_ancestor_depth(title, slot) for slot in tagged_slots)
    closer_slots = (
        slot for slot in slots if _common_ancestor_depth(title, slot) > max_depth
    )
    return (
        []
        if any(
            slot.is_running_text() and slot.path[-1].repeated for slot in closer_slots
        )
        else tagged_slots
    )


def _find_headline(
    slots: list[TextSlot], lead: TextSlot, body: Node
) -> TextSlot | None:
    """Return the ``h1`` closest to the body, excluding the site name.

    Falls back to a lower-level heading that immediately precedes the body within the same parent.
    """

    def is_headline(slot: TextSlot) -> bool:
        if (
            body in slot.path
            or "article" in lead.tags[: _common_ancestor_depth(slot, lead)]
        ):
            return True
        in_header = any(
            not HEADER_KEYWORDS.isdisjoint(node.label.split()) for node in slot.path
        )
        is_site_name = slot.is_template() or (
            in_header and slot.node.wording != VARIABLE_MARKER
        )
        return not is_site_name and slot.node.blocks[0] < lead.node.blocks[0]

    headlines = [slot for slot in slots if "h1" in slot.tags and is_headline(slot)]
    if not headlines and (depth := lead.path.index(body)) > 1:
        prev_block_id = (
            min(min(slot.node.blocks) for slot in slots if body in slot.path) - 1
        )
        preceding = (
            s
            for s in slots
            if prev_block_id in s.node.blocks
            and _common_ancestor_depth(s, lead) == depth
        )
        headlines = [
            slot
            for slot in preceding
            if slot.tags[-1] in HEADING_TAGS and slot.node.wording == VARIABLE_MARKER
        ]
    return max(
        headlines, key=lambda slot: _common_ancestor_depth(slot, lead), default=None
    )


def _find_article_region(lead: TextSlot, body: Node, headline: TextSlot | None) -> Node:
    articles = [
        element for element, tag in zip(lead.path, lead.tags) if tag == "article"
    ]
    if articles:
        return articles[-1]
    if (
        headline
        and body not in headline.path
        and _common_ancestor_depth(headline, lead) > 1
    ):
        return lead.path[_common_ancestor_depth(headline, lead) - 1]
    return body


def _is_article_content(slot: TextSlot, lead: TextSlot, body: Node) -> bool:
    if slot.is_template():
        return False
    if slot.container() is body:
        return slot.tags[-1] in PARAGRAPH_TAGS or not slot.is_links()
    branch = list(zip(slot.path, slot.tags))[_common_ancestor_depth(slot, lead) :]
    in_record = any(
        e.repeated and len(e.children) > 1 and tag != "section" for e, tag in branch
    )
    in_other_article = any(tag == "article" for _, tag in branch)
    return not (
        slot.is_links() or in_other_article or (in_record and body not in slot.path)
    )


def _common_ancestor_depth(left: TextSlot, right: TextSlot) -> int:
    return sum(a is b for a, b in zip(left.path, right.path))
