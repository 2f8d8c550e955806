"""Detect private keys and signed tokens by validating the structure of decoded bytes.

All nested lengths must be consistent, so random data, certificates, public keys and truncated examples are rejected.
"""

import base64
import json
from contextlib import suppress

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_IDENTIFIER = 0x06
_SEQUENCE = 0x30
# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature lengths in bytes for each algorithm in RFC 7518 and RFC 8037.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the kind of private key encoded in ``data``, or None if it is not a private key."""
    with suppress(ValueError):
        return (
            _detect_openssh_key_kind(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key_kind(data)
        )


def is_pgp_secret_key(data: bytes) -> bool:
    """Return whether ``data`` is a sequence of complete OpenPGP packets (RFC 9580) starting with a secret key."""
    with suppress(ValueError):
        reader, packets = _ByteReader(data), []
        while reader.remaining:
            packets.append(_read_pgp_packet(reader))
        return (
            bool(packets)
            and packets[0][0] == 5
            and b"\x03" <= packets[0][1][:1] <= b"\x06"
        )
    return False


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Return whether a JWT has a JSON header, a payload, and a signature of the right length for its algorithm."""
    try:
        header_fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = (
        str(header_fields.get("alg")) if isinstance(header_fields, dict) else None
    )
    return bool(decode_base64(payload)) and len(
        decode_base64(signature)
    ) in _SIGNATURE_BYTES.get(algorithm, ())


class _ByteReader:
    def __init__(self, data: bytes):
        self._data, self.remaining = data, len(data)

    def take(self, size: int) -> bytes:
        if size > self.remaining:
            raise ValueError("a length reaches past the end")
        start = len(self._data) - self.remaining
        self.remaining -= size
        return self._data[start : start + size]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size), "big")

    def string(self) -> bytes:
        return self.take(self.number(4))


def _parse_der_fields(data: bytes) -> tuple[list[int], list[bytes]]:
    """Parse all of ``data`` as consecutive DER values and return their tags and contents."""
    reader, tags, contents = _ByteReader(data), [], []
    while reader.remaining:
        tags.append(reader.number(1))
        length = reader.number(1)
        contents.append(
            reader.take(reader.number(length - 0x80) if length >= 0x80 else length)
        )
    return tags, contents


def _detect_der_key_kind(data: bytes) -> str | None:
    if data[:1] != bytes([_SEQUENCE]):
        return None
    _, (body,) = _parse_der_fields(data)
    tags, contents = _parse_der_fields(body)
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_private_key"
            if _parse_algorithm_oid(contents[0]).startswith(_PASSWORD_SCHEMES)
            else None
        )
    if tags[:1] != [_INTEGER] or contents[0] not in (b"\0", b"\1"):
        return None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and _parse_algorithm_oid(contents[1]):
        inner_tags, _ = _parse_der_fields(contents[2])
        return (
            "pkcs8_private_key"
            if inner_tags in ([_OCTETS], [_INTEGER], [_SEQUENCE])
            else None
        )
    if tags[:2] == [_INTEGER, _OCTETS] and contents[0] == b"\1":
        return (
            "ec_private_key"
            if 20 <= len(contents[1]) <= 72 and set(tags[2:]) <= {0xA0, 0xA1}
            else None
        )
    integers = [int.from_bytes(content, "big") for content in contents]
    if tags[:9] == [_INTEGER] * 9:
        _, modulus, _, _, first_prime, second_prime, *_ = integers
        return "rsa_private_key" if modulus == first_prime * second_prime > 1 else None
    if tags == [_INTEGER] * 6:
        _, prime, subgroup_order, *_ = integers
        return (
            "dsa_private_key"
            if subgroup_order > 1 and prime % subgroup_order == 1
            else None
        )
    return None


def _parse_algorithm_oid(data: bytes) -> bytes:
    tags, contents = _parse_der_fields(data)
    return contents[0] if tags[:1] == [_IDENTIFIER] else b""


def _detect_openssh_key_kind(data: bytes) -> str | None:
    reader = _ByteReader(data.removeprefix(_OPENSSH_MAGIC))
    cipher, _, _ = reader.string(), reader.string(), reader.string()
    key_types = [_ByteReader(reader.string()).string() for _ in range(reader.number(4))]
    private_section = _ByteReader(reader.string())
    checkint1 = private_section.take(4)
    checkint2 = private_section.take(4)
    if cipher != b"none":
        return "encrypted_private_key" if key_types else None
    return (
        "openssh_private_key"
        if checkint1 == checkint2 and [private_section.string()] == key_types[:1]
        else None
    )


def _read_pgp_packet(reader: _ByteReader) -> tuple[int, bytes]:
    header = reader.number(1)
    if header < 0x80:
        raise ValueError("not a packet")
    if header < 0xC0:
        return header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
    length = reader.number(1)
    if length == 255:
        length = reader.number(4)
    elif length >= 192:
        length = (length - 192) * 256 + reader.number(1) + 192
    return header & 0x3F, reader.take(length)
