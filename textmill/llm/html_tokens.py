"""Tokenize possibly malformed HTML into a balanced stream of block tags and text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

MAX_DEPTH = 64
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
# Void elements and document-level containers.
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|template|noscript|iframe|svg|select|button)(?![\w-])"
    rf"{_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Prefixes of class names that describe a state or topic rather than the element's role.
MODIFIER_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
INLINE_BOILERPLATE_KEYWORDS = frozenset(
    {"hidden", "ad", "ads", "adsbygoogle", "advert", "advertisement", "sponsored"}
)


class TextBlock(NamedTuple):
    """The text between two block tags and the number of its characters inside links."""

    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    name: str
    block: str
    depth: int
    muted: bool


def tokenize_html(html: str) -> Iterator[str | TextBlock | None]:
    """Yield a label at each block element's start, ``None`` at its end, and text blocks in between.

    Inline tags are stripped. Text in scripts, styles, comments, controls and hidden elements is
    skipped. Missing end tags are inferred and unmatched ones ignored. Elements nested deeper than
    ``MAX_DEPTH`` still split text blocks but emit no start or end tokens.
    """
    parts = MARKUP.split(html)
    stack, open_counts = [_OpenElement("", "", 0, False)], Counter[str]()
    text_buffer, link_chars = [unescape(parts[0])], 0

    def flush_text() -> list[TextBlock]:
        nonlocal link_chars
        text = " ".join("".join(text_buffer).split())
        blocks = [TextBlock(text, link_chars)] if text else []
        text_buffer.clear()
        link_chars = 0
        return blocks

    def close_element(tag: str) -> Iterator[TextBlock | None]:
        while len(stack) > 1:
            element = stack.pop()
            open_counts[element.name] -= 1
            if element.name not in INLINE_TAGS:
                yield from flush_text()
            if element.depth > stack[-1].depth:
                yield None
            if element.name == tag:
                return

    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        tag = (tag or "").lower()
        if tag == "br":
            text_buffer.append(" ")
        elif tag == "hr":
            yield from flush_text()
        elif closing_slash:
            if open_counts[tag]:
                yield from close_element(tag)
        elif tag and tag not in IGNORED_TAGS:
            words = _extract_attribute_words(tag, attributes) if attributes else []
            if tag in INLINE_TAGS:
                skip_text = stack[
                    -1
                ].muted or not INLINE_BOILERPLATE_KEYWORDS.isdisjoint(words)
                stack.append(
                    _OpenElement(tag, stack[-1].block, stack[-1].depth, skip_text)
                )
            else:
                while stack[-1].block == "p" or stack[-1].block in IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    yield from close_element(stack[-1].block)
                yield from flush_text()
                if stack[-1].depth < MAX_DEPTH:
                    yield " ".join([tag, *words])
                depth = min(stack[-1].depth + 1, MAX_DEPTH)
                stack.append(
                    _OpenElement(
                        tag, tag, depth, stack[-1].muted or words == ["hidden"]
                    )
                )
            open_counts[tag] += 1
        if text and not stack[-1].muted:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1].strip()) if open_counts["a"] else 0
    yield from close_element("")
    yield from flush_text()


def _extract_attribute_words(tag: str, attributes: str) -> list[str]:
    """Extract words from an element's class, id and role, dropping numbers since they vary by page.

    Multi-word heading IDs such as ``side-effects`` are skipped because they only repeat the heading.
    """
    words = []
    for name, raw_value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if (
            name == "id"
            and tag in HEADING_TAGS
            and len(NAME_WORD.findall(raw_value)) > 1
        ):
            continue
        if name in ("class", "id", "role"):
            names = [
                part
                for part in raw_value.strip("\"'").split()
                if not part.startswith(MODIFIER_PREFIXES)
            ]
            words += [word.lower() for word in NAME_WORD.findall(" ".join(names))]
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE.search(raw_value.lower())
        ):
            return ["hidden"]
    return words
