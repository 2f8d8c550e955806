"""Detect and redact credentials in text.

Three kinds are detected by pattern alone: ``assign``, a value of 8 or more characters assigned to a name such as
``password``; ``access``, a cloud access key id; and ``hex``, 32 or more lower-case hex digits. All other kinds are
reported only after the candidate has been decoded and parsed (:mod:`rillwork.llm.key_formats`): private keys in PEM
armour, base64 or hex, signed tokens, basic authentication, and any of these nested in another layer of base64 or hex.

The scan is a single pass with no shuffle. For each pattern, a linear-time regex prefilter selects the candidate texts.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from rillwork.llm.key_formats import (
    decode_base64,
    is_pgp_secret_key,
    is_signed_token,
    detect_private_key_kind,
)
from rillwork.llm.texts import replace_spans, to_valid_utf8

PATTERN_KINDS = ("assign", "access", "hex")

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)
_LINE_BREAK = re.compile(r"\\+[nr]|[\r\n]")
_ARMOUR_HEADER = re.compile(r"[A-Z][A-Za-z-]{2,20}: ")


class Finding(NamedTuple):
    """A matched span in code points, end exclusive. The secret value begins at ``value_start``, after any key name."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(text: Column) -> Column:
    """Return an array of :class:`Finding` structs sorted by start offset, with ``PATTERN_KINDS`` first on ties.

    Each pattern yields leftmost, non-overlapping matches, but matches of different patterns may overlap. Null and empty
    texts yield an empty array.
    """

    @arrow_udf(
        "array<struct<kind:string, start:bigint, end:bigint, value_start:bigint>>"
    )
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(texts), pa.list_(_FINDING_TYPE))

    return find(text)


def scan_secrets(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``findings`` from :func:`find_secrets` for every row."""
    return docs_df.select("doc_id", find_secrets(to_valid_utf8()).alias("findings"))


def redact_secrets(docs_df: DataFrame, replacement: str = "<SECRET>") -> DataFrame:
    """Replace every secret in ``text`` with ``replacement``. Nulls and texts without secrets are unchanged."""

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        row_spans = (
            [(finding.value_start, finding.end) for finding in findings]
            for findings in _scan(texts)
        )
        redacted = [
            replace_spans(text.as_py(), spans, replacement) if spans else None
            for text, spans in zip(texts, row_spans)
        ]
        return pa.array(redacted, pa.string())

    return docs_df.withColumn("text", coalesce(redact(to_valid_utf8()), "text"))


class _Detector(NamedTuple):
    """A regex-based secret detector.

    ``hint`` is an RE2 prefilter that must match every text with a finding. ``confirm`` returns a match's kind, or
    ``None`` to reject it.
    """

    hint: str
    pattern: str
    confirm: Callable[[re.Match], str | None]

    def find(self, text: str) -> Iterator[Finding]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if kind := self.confirm(match):
                yield Finding(
                    kind,
                    *match.span(),
                    match.start("value" if "value" in match.re.groupindex else 0),
                )


def _validate_armoured_key(match: re.Match) -> str | None:
    """Return the kind of an armoured private key, or ``None`` if it is invalid.

    Keys are often quoted, indented or escaped, so non-base64 characters are stripped, along with header lines.
    """
    lines = (
        line
        for line in _LINE_BREAK.split(match["body"])
        if not _ARMOUR_HEADER.search(line)
    )
    data = decode_base64(
        re.sub(r"[^A-Za-z0-9+/=]", "", "".join(lines)).partition("=")[0]
    )
    if "PGP" in match["label"]:
        return "pgp_private_key" if is_pgp_secret_key(data) else None
    if "Proc-Type: 4,ENCRYPTED" in match["body"]:
        return (
            "encrypted_private_key" if len(data) >= 48 and len(data) % 8 == 0 else None
        )
    return detect_private_key_kind(data)


def _validate_decoded_key(data: bytes) -> str | None:
    if data.isascii():
        nested_kinds = (
            finding.kind
            for detector in _STRUCTURAL_DETECTORS
            for finding in detector.find(data.decode())
        )
        return detect_private_key_kind(data) or next(nested_kinds, None)
    return detect_private_key_kind(data)


def _validate_basic_auth(match: re.Match) -> str | None:
    return (
        "basic_credentials"
        if re.fullmatch(rb"[!-9;-~]+:[ -~]+", decode_base64(match["value"]))
        else None
    )


_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
_PATTERN_DETECTORS = (
    _Detector(
        _ASSIGNMENT_PATTERN,
        _ASSIGNMENT_PATTERN,
        lambda match: "assign" if len(match["value"]) >= 8 else None,
    ),
    _Detector("AKIA", "AKIA[A-Z0-9]{12,}", lambda match: "access"),
    _Detector("[0-9a-f]{32}", "[0-9a-f]{32,}", lambda match: "hex"),
)
_STRUCTURAL_DETECTORS = (
    _Detector(
        "PRIVATE KEY",
        r"-----BEGIN (?P<label>[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
        r"(?P<body>(?:[^-]++|-(?!----))*+)-----END (?P=label)-----",
        _validate_armoured_key,
    ),
    _Detector(
        r"e[wy][\w-]{8,}\.[\w-]+\.[\w-]{40}",
        r"(?<![\w-])(e[wy][\w-]{8,}+)\.([\w-]++)\.([\w-]{40,}+)",
        lambda match: "signed_token" if is_signed_token(*match.groups()) else None,
    ),
    _Detector(
        "Basic ", r"\bBasic +(?P<value>[A-Za-z0-9+/]{12,}={0,2})", _validate_basic_auth
    ),
    _Detector(
        r"[\w+/-]{60}",
        r"[\w+/-]{60,}={0,2}",
        lambda match: _validate_decoded_key(decode_base64(match[0])),
    ),
    _Detector(
        "[0-9A-Fa-f]{90}",
        "(?:[0-9A-Fa-f]{2}){45,}+",
        lambda match: _validate_decoded_key(bytes.fromhex(match[0])),
    ),
)


def _scan(texts: pa.Array) -> list[list[Finding]]:
    findings_by_row = [[] for _ in range(len(texts))]
    for detector in (*_PATTERN_DETECTORS, *_STRUCTURAL_DETECTORS):
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.hint)
        ).to_pylist():
            findings_by_row[row_index] += detector.find(texts[row_index].as_py())
    return [
        sorted(findings, key=lambda finding: finding.start)
        for findings in findings_by_row
    ]
