"""Detect private keys and signed tokens by structure, without verifying or using them."""

import base64
import binascii
import json
from collections.abc import Iterator

# ASN.1 tags (ITU-T X.690).
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
# Encoded OID prefixes for password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1.
ENCRYPTION_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature lengths in bytes for each signing algorithm (RFC 7518, RFC 8037, RFC 8812).
RSA_LENGTHS = range(128, 2049, 64)
SIGNATURE_LENGTHS = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    "RS256": RSA_LENGTHS,
    "RS384": RSA_LENGTHS,
    "RS512": RSA_LENGTHS,
    "PS256": RSA_LENGTHS,
    "PS384": RSA_LENGTHS,
    "PS512": RSA_LENGTHS,
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except binascii.Error:
        return b""


def is_signed_jwt(header: str, claims: str, signature: str) -> bool:
    """Check that the header specifies a signing algorithm and the signature length matches it."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    if not isinstance(fields, dict) or not decode_base64(claims):
        return False
    return len(decode_base64(signature)) in SIGNATURE_LENGTHS.get(
        str(fields.get("alg")), ()
    )


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and byte length of the private key at the start of ``data``, or ``None``.

    Nested lengths must fit their parent exactly. Public keys and certificates are not matched.
    """
    try:
        return (
            _detect_openssh_key(data)
            if data.startswith(OPENSSH_MAGIC)
            else _detect_der_key(memoryview(data))
        )
    except ValueError:
        return None


def _detect_der_key(data: memoryview) -> tuple[str, int] | None:
    tag, body, length = _read_der_element(data, 0)
    if tag != SEQUENCE:
        return None
    _validate_der_nesting(body)
    fields = list(_iter_der_elements(body))
    tags = [tag for tag, _ in fields]
    if len(fields) < 2:
        return None
    version = int.from_bytes(fields[0][1]) if tags[0] == INTEGER else None
    if version in (0, 1) and tags[:9] == [INTEGER] * 9:
        return "rsa_key", length
    if version == 0 and tags == [INTEGER] * 6:
        return "dsa_key", length
    if version == 1 and tags[1] == OCTETS and len(fields[1][1]) >= 20:
        return "ec_key", length
    if (
        version in (0, 1)
        and tags[1:3] == [SEQUENCE, OCTETS]
        and _read_algorithm_oid(fields[1][1])
    ):
        _validate_der_nesting(fields[2][1])
        return "pkcs8_key", length
    if tags == [SEQUENCE, OCTETS] and _read_algorithm_oid(fields[0][1]).startswith(
        ENCRYPTION_SCHEMES
    ):
        return "encrypted_key", length
    return None


def _read_algorithm_oid(identifier: memoryview) -> bytes:
    tag, body, _ = _read_der_element(identifier, 0)
    return bytes(body) if tag == OBJECT_ID else b""


def _validate_der_nesting(data: memoryview) -> None:
    constructed_bit = 0x20
    stack = [data]
    while stack:
        stack += [
            body
            for tag, body in _iter_der_elements(stack.pop())
            if tag & constructed_bit
        ]


def _iter_der_elements(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    offset = 0
    while offset < len(data):
        tag, body, offset = _read_der_element(data, offset)
        yield tag, body


def _read_der_element(data: memoryview, offset: int) -> tuple[int, memoryview, int]:
    tag, length = _take(data, offset, 2)
    offset += 2
    if length >= 0x80:
        n_length_bytes = length - 0x80
        if not 1 <= n_length_bytes <= 4:
            raise ValueError("no definite length")
        length = int.from_bytes(_take(data, offset, n_length_bytes))
        offset += n_length_bytes
    return tag, _take(data, offset, length), offset + length


def _detect_openssh_key(data: bytes) -> tuple[str, int] | None:
    cipher, offset = _read_ssh_string(data, len(OPENSSH_MAGIC))
    _, offset = _read_ssh_string(data, offset)
    _, offset = _read_ssh_string(data, offset)
    n_keys = int.from_bytes(_take(data, offset, 4))
    offset += 4
    for _ in range(n_keys):
        public_key, offset = _read_ssh_string(data, offset)
        _read_ssh_string(public_key, 0)
    private_section, offset = _read_ssh_string(data, offset)
    # The private section starts with two equal check integers, comparable only when unencrypted.
    checkints_ok = cipher != b"none" or _take(private_section, 0, 4) == _take(
        private_section, 4, 4
    )
    return ("openssh_key", offset) if n_keys and checkints_ok else None


def _read_ssh_string(data: bytes, offset: int) -> tuple[bytes, int]:
    length = int.from_bytes(_take(data, offset, 4))
    return _take(data, offset + 4, length), offset + 4 + length


def _take[T: (bytes, memoryview)](data: T, offset: int, length: int) -> T:
    if offset + length > len(data):
        raise ValueError("a length runs past its parent")
    return data[offset : offset + length]
