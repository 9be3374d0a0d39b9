"""Per-host wrapper induction with union-free regular expressions (Crescenzi, Mecca and Merialdo, 2001).

Each page starts as an expression matching only that page. Aligning two expressions generalises
both: text mismatches become slots, and tag mismatches become repeated or optional nodes. Wrappers
can also be aligned with each other, so they can be inferred in parallel.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from textmill.llm.html_tokens import TextBlock

PAGE, TEXT, GROUP = "page", "#text", "("
MAX_PERIOD = 4
VARIABLE_MARKER = -1


@dataclass(eq=False)
class Node:
    """Expression tree node: an HTML element, a text block, or a repeating group of siblings.

    For text nodes, ``wording`` is the hash of the text and ``story`` is the hash of the page's
    longest text block. Each becomes ``VARIABLE_MARKER`` once merged nodes disagree on it.
    ``blocks`` holds the indices of a single page's text blocks that map to this node.
    """

    label: str
    children: list["Node"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    wording: int = VARIABLE_MARKER
    story: int = VARIABLE_MARKER
    blocks: list[int] = field(default_factory=list)

    def __str__(self) -> str:
        inner = " ".join(map(str, self.children))
        if self.label == TEXT:
            body = "#slot" if self.wording == VARIABLE_MARKER else "#fixed"
        else:
            body = (
                f"({inner})"
                if self.label.startswith(GROUP)
                else f"{self.label}[{inner}]"
            )
        return body + ("", "?", "+", "*")[self.optional + 2 * self.repeated]

    def absorb(self, other: "Node") -> "Node":
        """Merge ``other`` into this node. It must have the same label and must not be reused."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.seen += other.seen
        if self.label != TEXT:
            self.children = _align_nodes(self.children, other.children)
            return self
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.wording = (
            self.wording if self.wording == other.wording else VARIABLE_MARKER
        )
        self.story = self.story if self.story == other.story else VARIABLE_MARKER
        self.blocks += other.blocks
        return self

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in breadth-first order."""
        queue = [self]
        for node in queue:
            yield node
            queue += node.children

    def prune(self, max_nodes: int) -> "Node":
        """Drop the least frequent nodes. Aligning a page that contains them adds them back."""
        retained_nodes = set(
            sorted(self.walk(), key=lambda node: -node.seen)[:max_nodes]
        )
        for node in self.walk():
            node.children = [
                child for child in node.children if child in retained_nodes
            ]
        return self

    def dumps(self) -> str:
        """Serialise the expression to JSON, excluding the page-specific ``blocks``."""
        return json.dumps(
            self, default=lambda node: list(vars(node).values())[:-1], separators=",:"
        )

    @classmethod
    def from_fields(cls, fields: list) -> "Node":
        """Build an expression from the parsed JSON output of :meth:`dumps`."""
        label, children, *rest = fields
        return cls(label, [cls.from_fields(child) for child in children], *rest)


def build_page_expression(
    tokens: Iterable[str | TextBlock | None], numbered: bool
) -> tuple[Node, list[str]]:
    """Return a page's expression tree and texts. If ``numbered``, store text indices in ``blocks``."""
    tokens = list(tokens)
    texts = [token.text for token in tokens if isinstance(token, TextBlock)]
    main_text_hash = zlib.crc32(max(texts, key=len, default="").encode())
    stack, block_index = [Node(PAGE)], 0
    for token in [*tokens, None]:
        if isinstance(token, TextBlock):
            text_node = Node(
                TEXT,
                chars=len(token.text),
                link_chars=token.link_chars,
                story=main_text_hash,
            )
            text_node.wording, text_node.blocks = (
                zlib.crc32(token.text.encode()),
                [block_index] * numbered,
            )
            stack[-1].children.append(text_node)
            block_index += 1
        elif token is None:
            element = stack.pop()
            element.children = _collapse_repeats(element.children)
        else:
            stack.append(Node(token))
            stack[-2].children.append(stack[-1])
    return element, texts


def _align_nodes(left: list[Node], right: list[Node]) -> list[Node]:
    if _get_labels(left) == _get_labels(right):
        return [node.absorb(other) for node, other in zip(left, right)]
    patterns = {
        _get_labels(node.children) for node in left + right if node.label[0] == GROUP
    }
    left, right = _group_sequences(left, patterns), _group_sequences(right, patterns)
    aligned = []
    for opcode, a_start, a_end, b_start, b_end in SequenceMatcher(
        None, _get_labels(left), _get_labels(right)
    ).get_opcodes():
        if opcode == "equal":
            aligned += map(Node.absorb, left[a_start:a_end], right[b_start:b_end])
        else:
            for node in left[a_start:a_end] + right[b_start:b_end]:
                node.optional = True
                aligned.append(node)
    return _collapse_repeats(aligned)


def _collapse_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse consecutive occurrences of a label or label sequence into one repeated node."""
    if len(nodes) < 2:
        return nodes
    collapsed = nodes[:1]
    for node in nodes[1:]:
        if node.label == collapsed[-1].label:
            collapsed[-1].absorb(node).repeated = True
        else:
            collapsed.append(node)
    labels = _get_labels(collapsed)
    repeated_patterns = {
        labels[start : start + period]
        for period in range(2, MAX_PERIOD + 1)
        for start in range(len(labels) - 2 * period + 1)
        if labels[start : start + period] == labels[start + period : start + 2 * period]
    }
    collapsed = _group_sequences(collapsed, repeated_patterns)
    return _collapse_repeats(collapsed) if len(collapsed) < len(labels) else collapsed


def _group_sequences(nodes: list[Node], patterns: set[tuple[str, ...]]) -> list[Node]:
    """Wrap each sequence matching a label pattern in a group node. Groups do not nest directly."""
    patterns = {
        pattern for pattern in patterns if all(label[0] != GROUP for label in pattern)
    }
    if not patterns:
        return nodes
    grouped, labels, start = [], _get_labels(nodes), 0
    while start < len(nodes):
        candidates = (
            labels[start : start + period] for period in range(2, MAX_PERIOD + 1)
        )
        if pattern := next(
            (sequence for sequence in candidates if sequence in patterns), None
        ):
            grouped.append(
                Node(GROUP + ",".join(pattern), nodes[start : start + len(pattern)])
            )
            start += len(pattern)
        else:
            grouped.append(nodes[start])
            start += 1
    return grouped


def _get_labels(nodes: list[Node]) -> tuple[str, ...]:
    return tuple([node.label for node in nodes])
