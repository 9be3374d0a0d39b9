"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import random
import re
import textwrap
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import to_row_multiset, create_documents_df
from textmill.llm.key_formats import detect_private_key
from textmill.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)

RANDOM_BYTES = random.Random(0).randbytes(300)


def encode_der(tag, *parts):
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature):
    parts = (header.encode(), b'{"sub":"nobody"}', signature)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ED25519 = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, RANDOM_BYTES[:40])] * 8
    ),
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, RANDOM_BYTES[:41])] * 5
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2a\x03")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", RANDOM_BYTES[:32]),
        b"abcdabcd" + RANDOM_BYTES[:64],
    ),
}
SIGNED_JWT = make_jwt('{"alg":"HS256"}', RANDOM_BYTES[:32])


def find_validated_secrets(text):
    return [
        (s.kind, text[s.start : s.end])
        for s in find_secrets(text)
        if s.kind not in PATTERN_KINDS
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_detects_private_keys_in_each_encoding(kind):
    wrapped = textwrap.fill(b64(KEYS[kind]), 64)
    pem = f"-----BEGIN MADE UP KEY-----\n{wrapped}\n-----END MADE UP KEY-----"
    assert find_validated_secrets(pem) == [(kind, wrapped)]
    assert find_validated_secrets(pem.replace("\n", "\\n")) == [
        (kind, wrapped.replace("\n", "\\n"))
    ]
    assert find_validated_secrets(pem.replace("\n", " ")) == [
        (kind, wrapped.replace("\n", " "))
    ]
    for encoded in (wrapped, KEYS[kind].hex().upper()):
        assert find_validated_secrets(f"😀 {encoded}\nand so on") == [(kind, encoded)]
    assert find_validated_secrets(f"x {b64(pem.encode())} y") == [
        (kind, b64(pem.encode()))
    ]
    assert find_validated_secrets(b64(KEYS[kind][:-3])) == []


def test_detects_keys_on_consecutive_lines():
    lines = [RANDOM_BYTES.hex().upper(), *(key.hex().upper() for key in KEYS.values())]
    assert find_validated_secrets("\n".join(lines)) == list(zip(KEYS, lines[1:]))


def test_jwt_requires_algorithm_and_matching_signature_length():
    assert find_validated_secrets(f"see a.very-long-host-name.{SIGNED_JWT}.") == [
        ("signed_token", SIGNED_JWT)
    ]
    for header in (
        '{"alg":"HS512"}',
        '{"alg":["HS256"]}',
        '["alg","HS256"]',
        "alg is HS256 here",
    ):
        assert find_validated_secrets(make_jwt(header, RANDOM_BYTES[:32])) == []


def test_ignores_random_bytes_public_keys_and_invalid_inner_lengths():
    public_key = encode_der(0x30, ED25519, encode_der(3, RANDOM_BYTES[:33]))
    invalid_length_key = encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519,
        encode_der(4, b"\x04\x21" + RANDOM_BYTES[:32]),
    )
    assert (
        find_validated_secrets(
            " ".join(map(b64, (RANDOM_BYTES, public_key, invalid_length_key)))
        )
        == []
    )


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
def test_corrupt_keys_do_not_raise(key, offset, replacement):
    detect_private_key(key[:offset] + replacement + key[offset + 1 :])


TEXT_FRAGMENTS = [
    "ToKen",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "é",
    "\n",
    "AKIA",
    "Z9" * 4,
    "0af" * 4,
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_applies_min_length_after_pattern_matching(text):
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""(?ai){keyword_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    assert find_secrets(text) == sorted(expected, key=lambda span: span[1])


def test_edge_case_rows_without_secrets_are_unchanged(rows, docs):
    assert to_row_multiset(scan_secrets(docs), "doc_id", "secrets") == Counter(
        (n, ()) for n, _ in rows
    )
    assert to_row_multiset(redact_secrets(docs), "doc_id", "text") == Counter(rows)


def test_spans_count_code_points_and_overlaps_are_redacted_once(spark):
    docs = create_documents_df(
        spark,
        [
            (1, f"😀 token={'0f' * 12} ok"),
            (2, f"({SIGNED_JWT})"),
            (3, "AKIA" + "X" * 16),
        ],
    )
    spans = scan_secrets(docs).filter("doc_id = 1").first().secrets
    assert list(map(tuple, spans)) == [("assign", 2, 32), ("hex", 8, 32)]
    assert dict(redact_secrets(docs, "*").select("doc_id", "text").collect()) == {
        1: "😀 * ok",
        2: "(*)",
        3: "*",
    }


def test_secrets_stay_aligned_with_rows_across_batch_slices(spark):
    padding = "é " * 200_000
    docs = create_documents_df(
        spark,
        [(n, f"{n} secret=made-up-{n} {padding}") for n in range(12)],
        partitions=1,
    )
    assert dict(redact_secrets(docs, "*").select("doc_id", "text").collect()) == {
        n: f"{n} * {padding}" for n in range(12)
    }
