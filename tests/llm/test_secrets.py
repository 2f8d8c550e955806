"""All keys, tokens and passwords here are synthetic test data, not real credentials."""

import base64
import json
import random
import re
import textwrap

from rillwork.llm.secrets import PATTERN_KINDS, redact_secrets, scan_secrets
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows

RANDOM_BYTES = random.Random(0).randbytes(300)


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(label: str, data: bytes, headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def token(header: object, signature: bytes) -> str:
    parts = (json.dumps(header).encode(), b'{"sub": "nobody"}', signature)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**127 - 1, 2**521 - 1
RSA = encode_der(0x30, integers(0, P * Q, 65537, 3**150, P, Q, 5, 7, 11))
EC = encode_der(
    0x30,
    integers(1),
    encode_der(4, RANDOM_BYTES[:32]),
    encode_der(0xA0, encode_der(6, b"\x2a\x86\x48\xce\x3d\x03\x01\x07")),
)
PKCS8 = encode_der(
    0x30,
    integers(0),
    encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
    encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
)
ENCRYPTED_PKCS8 = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, RANDOM_BYTES[:64]),
)
SSH_PARTS = encode_ssh_strings(
    encode_ssh_strings(b"ssh-ed25519", RANDOM_BYTES[:32]),
    b"samesame" + encode_ssh_strings(b"ssh-ed25519", RANDOM_BYTES[:64]),
)
SSH = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + SSH_PARTS
)
PGP = b"\xc5\x65\x04" + RANDOM_BYTES[:100] + b"\xb4\x06nobody"

VALID_SECRETS = [
    ("rsa_private_key", encode_pem("RSA PRIVATE KEY", RSA)),
    ("rsa_private_key", encode_pem("RSA PRIVATE KEY", RSA).replace("\n", "\\n")),
    ("rsa_private_key", b64(encode_pem("RSA PRIVATE KEY", RSA).encode())),
    (
        "dsa_private_key",
        encode_pem(
            "DSA PRIVATE KEY", encode_der(0x30, integers(0, 2 * P * Q + 1, P, 2, 3, 4))
        ),
    ),
    ("ec_private_key", EC.hex().upper()),
    ("pkcs8_private_key", b64(PKCS8)),
    ("encrypted_private_key", encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED_PKCS8)),
    (
        "encrypted_private_key",
        encode_pem(
            "EC PRIVATE KEY",
            RANDOM_BYTES[:128],
            "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES,00\n\n",
        ),
    ),
    ("openssh_private_key", encode_pem("OPENSSH PRIVATE KEY", SSH)),
    ("pgp_private_key", encode_pem("PGP PRIVATE KEY BLOCK", PGP, "Version: 1\n\n")),
    ("signed_token", token({"alg": "HS256"}, RANDOM_BYTES[:32])),
    ("signed_token", token({"typ": "JWT", "alg": "RS256"}, RANDOM_BYTES[:256])),
]
INVALID_SECRETS = [
    encode_pem("RSA PRIVATE KEY", RANDOM_BYTES),
    encode_pem("RSA PRIVATE KEY", RSA[:-3]),
    encode_pem(
        "RSA PRIVATE KEY",
        encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11)),
    ),
    encode_pem("OPENSSH PRIVATE KEY", SSH.replace(b"samesame", b"not same")),
    encode_pem("PGP PRIVATE KEY BLOCK", PGP[:-1]),
    encode_pem(
        "PUBLIC KEY",
        encode_der(
            0x30,
            encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
            encode_der(3, RANDOM_BYTES[:33]),
        ),
    ),
    "-----BEGIN PRIVATE KEY-----\n<paste your key here>\n-----END PRIVATE KEY-----",
    "-----BEGIN PRIVATE KEY-----" * 3000,
    "eyJ" * 30_000 + ".a." + "z" * 50,
    b64(RANDOM_BYTES),
    RANDOM_BYTES.hex().upper(),
    token({"alg": "HS256"}, RANDOM_BYTES[:40]),
    token({"alg": ["HS256"]}, RANDOM_BYTES[:32]),
    token({"typ": "JWT"}, RANDOM_BYTES[:32]),
]


def test_reports_only_structurally_valid_secrets(spark):
    texts = [text for _, text in VALID_SECRETS] + INVALID_SECRETS
    actual = collect_sorted_rows(
        scan_secrets(
            documents(spark, [(n, f"é🙂 {text} end") for n, text in enumerate(texts)])
        )
    )
    expected = [[(kind, 3, 3 + len(text), 3)] for kind, text in VALID_SECRETS] + [
        []
    ] * len(INVALID_SECRETS)
    assert [findings for _, findings in actual] == expected


def test_patterns_match_brute_force(spark):
    def reference_scan(text):
        assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        matches = [
            ("assign", *match.span())
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 8
        ]
        matches += [
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 16
        ]
        matches += [
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 32
        ]
        return sorted(matches, key=lambda match: match[1])

    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "to\u212aen",
        "AKIA",
        "ABC123XYZ",
        "0a1b2c3d" * 2,
        "f" * 15,
        *"==:\"' 🙂\n",
    ]
    rows = make_edge_case_rows() + [
        (1000 + n, "".join(rng.choices(fragments, k=60))) for n in range(300)
    ]
    actual = collect_sorted_rows(scan_secrets(documents(spark, rows)))
    pattern_findings = [
        (doc_id, [finding[:3] for finding in findings if finding[0] in PATTERN_KINDS])
        for doc_id, findings in actual
    ]
    assert {
        finding[0] for _, findings in pattern_findings for finding in findings
    } == set(PATTERN_KINDS)
    assert_same_rows(
        pattern_findings,
        [(doc_id, reference_scan(text or "")) for doc_id, text in rows],
    )


def test_redaction_replaces_only_secret_values(spark):
    texts = [
        None,
        "",
        "password = short",
        f'é token = "{"ab" * 20}" ok',
        f"Authorization: Basic {b64(b'me:made-up')}",
    ]
    docs = documents(spark, list(enumerate(texts)))
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [*texts[:3], 'é token = "<SECRET>" ok', "Authorization: Basic <SECRET>"]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(expected)
    )
    assert scan_secrets(redacted_df).filter("size(findings) > 0").count() == 0


def test_empty_input(spark):
    assert collect_sorted_rows(scan_secrets(documents(spark, []))) == []
