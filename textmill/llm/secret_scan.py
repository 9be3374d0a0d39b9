"""Secret detection and redaction in a single pass, without a shuffle.

Three patterns are reported without validation: assignments to a credential-like name (``assign``),
access key ids (``access``) and long hex strings (``hex``). Any other base64 or hex string is only a
candidate. It is decoded, recursively for nested encodings, and reported with the kind of its
content if that parses as a private key or a signed token.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import map_texts
from textmill.llm.key_formats import decode_base64, is_signed_jwt, detect_private_key
from textmill.llm.rows import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[REDACTED]"

ASSIGNMENT = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
LONG_HEX = re.compile("[0-9a-f]{24,}")

# Encoded data may be wrapped over indented lines.
LINE_BREAK = r"[ \t]*+\r?\n[ \t]*+"
BASE64 = re.compile(
    rf"[\w+/][\w+/-]{{39,}}+(?:{LINE_BREAK}[\w+/][\w+/-]*+)*+=*", re.ASCII
)
HEX = re.compile(rf"[0-9A-Fa-f]{{32,}}+(?:{LINE_BREAK}[0-9A-Fa-f]++)*+")
# Text from web pages and logs has its line breaks replaced with spaces.
SPACED_BASE64 = re.compile(
    r"(?<![\w+/])(?:[\w+/]{60,80}+[ \t]++)++[\w+/]*+=*", re.ASCII
)
NON_WHITESPACE = re.compile(r"\S+")
JWT_CANDIDATE = re.compile(
    r"(?<![\w-])(?=([\w-]{16,}+)\.([\w-]++)\.([\w-]{40,}+))", re.ASCII
)
PREFILTER_PATTERN = "|".join(
    [ASSIGNMENT.pattern, ACCESS_KEY.pattern, "[0-9A-Fa-f]{24}", "[A-Za-z0-9+/_-]{40}"]
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """The location of a secret as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` array of spans from :func:`find_secrets`; empty for null or empty text."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text) if text else [] for text in _prefilter_texts(texts)],
            _SPANS_TYPE,
        )

    spans = map_texts(
        _valid_utf8_text(), scan_batch, "array<struct<kind:string,start:long,end:long>>"
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Redact secrets in ``text``, merging overlapping spans. Null and secret-free texts are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [
            text and _redact_text(text, placeholder) for text in _prefilter_texts(texts)
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text",
        F.coalesce(map_texts(_valid_utf8_text(), redact_batch, "string"), "text"),
    )


def find_secrets(text: str) -> list[Span]:
    """Return secret spans sorted by start. Ties list pattern matches first, in ``PATTERN_KINDS`` order."""
    assignments = (
        m for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED_CHARS
    )
    matches_by_kind = (assignments, ACCESS_KEY.finditer(text), LONG_HEX.finditer(text))
    spans = [
        Span(kind, *m.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind)
        for m in matches
    ]
    return sorted(
        [*spans, *dict.fromkeys(_find_validated_secrets(text))],
        key=lambda span: span.start,
    )


def _find_validated_secrets(text: str) -> Iterator[Span]:
    # Escaped newlines and PEM dashes would match as data. Equal-length whitespace preserves offsets.
    text = (
        text.replace("\\r\\n", "   \n").replace("\\n", " \n").replace("-----", "     ")
    )
    for match in JWT_CANDIDATE.finditer(text):
        if is_signed_jwt(*match.groups()):
            yield Span("signed_token", match.start(), match.end(3))
    for pattern, bits_per_char in ((BASE64, 6), (SPACED_BASE64, 6), (HEX, 4)):
        for match in pattern.finditer(text):
            spans = list(_validate_candidate(match, bits_per_char))
            yield from spans
            # A multiline match may hold one value per line rather than a single wrapped value.
            if "\n" in match[0]:
                resume_pos = spans[0].end if spans else match.start()
                for line_match in NON_WHITESPACE.finditer(
                    text, resume_pos, match.end()
                ):
                    yield from _validate_candidate(line_match, bits_per_char)


def _validate_candidate(match: re.Match, bits_per_char: int) -> Iterator[Span]:
    encoded = "".join(match[0].split()).rstrip("=")
    # Truncate to whole bytes, since the match may include the first word of the next line.
    truncated = encoded[
        : _encoded_length(len(encoded) * bits_per_char // 8, bits_per_char)
    ]
    decoded = (
        bytes.fromhex(truncated) if bits_per_char == 4 else decode_base64(truncated)
    )
    if key_info := detect_private_key(decoded):
        kind, n_bytes = key_info
        key_match = re.match(
            rf"(?:\s*+\S){{{_encoded_length(n_bytes, bits_per_char)}}}=*", match[0]
        )
        yield Span(kind, match.start(), match.start() + key_match.end())
    elif nested_secret := next(
        _find_validated_secrets(decoded.decode("latin-1")), None
    ):
        yield Span(nested_secret.kind, *match.span())


def _encoded_length(n_bytes: int, bits_per_char: int) -> int:
    return -(-8 * n_bytes // bits_per_char)


def _redact_text(text: str, placeholder: str) -> str:
    parts, last_end = [], 0
    for span in find_secrets(text):
        if span.start >= last_end:
            parts += [text[last_end : span.start], placeholder]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Replace texts that cannot match any pattern with None, using a single linear-time scan."""
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())
