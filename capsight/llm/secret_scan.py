"""Secrets in texts, confirmed by their structure.

Plain patterns find assignments, access-key ids and long hexadecimal runs. Besides those, runs
of base64 or hexadecimal are decoded and only reported when what they hold parses: a DER
structure whose nested lengths add up, an SSH key blob of length-prefixed fields, or a signed
token whose header is a JSON object that names an algorithm. A key in base64 ends where its own
lengths say, so a line of ordinary text after it doesn't hide it.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.llm.frames import text_or_empty
from capsight.llm.spans import Span, digest, listed

BASE = ("assign", "access", "hex")
KINDS = (*BASE, "der_key", "ssh_key", "signed_token")

_ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""")
_KEYWORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]*+)\.([A-Za-z0-9_-]++)\.([A-Za-z0-9_-]*+)")
_ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{24,}")
#: Base64 may be wrapped into lines, as key files are; the last one may be very short.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}+(?:\r?\n[A-Za-z0-9+/]{4,}+)*+"
                     r"(?:={1,2}|\r?\n(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=))?")
_LINE = re.compile(r"[A-Za-z0-9+/]+")
#: The least length of a key's first line.
_FIRST_LINE = 40
_SSH_NAME = re.compile(rb"(ssh|ecdsa|sk)-")
_SSH_FILE = b"openssh-key-v1\0"
_NESTED = {0x30, 0x31, 0xA0, 0xA1}
_PRIMITIVE = {0x01, 0x02, 0x03, 0x04, 0x05, 0x06, 0x0C, 0x13, 0x80, 0x81}


def base_spans(text: str) -> list[Span]:
    """What the plain patterns find, leftmost and not overlapping per kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _der_fields(data: bytes, at: int, end: int, depth: int = 0) -> int | None:
    """The number of integers, bit and octet strings if the nested lengths fill the range."""
    keys = 0
    while at < end:
        if at + 2 > end or depth > 8:
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > end:
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > end or tag not in _NESTED | _PRIMITIVE:
            return None
        if tag in _NESTED:
            inner = _der_fields(data, at, at + length, depth + 1)
            if inner is None:
                return None
            keys += inner
        elif tag in (0x02, 0x03, 0x04) and length:
            keys += 1
        at += length
    return keys


def key_kind(data: bytes) -> str | None:
    """Which key encoding the bytes are, if any."""
    if data[:1] == b"\x30" and len(data) >= 24 and _der_fields(data, 0, len(data)):
        return "der_key"
    if data.startswith(_SSH_FILE):
        return "ssh_key"
    at, fields = 0, 0
    while at + 4 <= len(data):
        length = int.from_bytes(data[at:at + 4], "big")
        if fields == 0 and not _SSH_NAME.match(data[4:4 + length]):
            return None
        at, fields = at + 4 + length, fields + 1
    return "ssh_key" if fields >= 2 and at == len(data) else None


def _is_signed_header(part: str) -> bool:
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _decoded(run: str, start: int, at: int, size: int) -> bytes:
    """``size`` bytes from byte ``at`` on of the base64 that begins at ``start``, fewer at its end."""
    part = run[start + at // 3 * 4:start - (-(at + size) // 3) * 4]
    part = part[:-1] if len(part) % 4 == 1 else part
    return base64.b64decode(part + "=" * (-len(part) % 4))[at % 3:at % 3 + size]


def _key_at(run: str, start: int, ends: dict[int, int]) -> tuple[str | None, int]:
    """The kind of the key that begins at ``start``, if one does, and its end, one of ``ends``.

    The key's own lengths tell where it ends.
    """
    def after(at: int) -> int:
        return at + 4 + int.from_bytes(_decoded(run, start, at, 4), "big")

    def place(at: int) -> int:
        return start - (-4 * at // 3)

    head, at, size = _decoded(run, start, 0, 24), 0, 3 * (len(run) - start) // 4
    if head[:1] == b"\x30":
        more = head[1] & 0x7F if head[1] >= 0x80 else 0
        at = 2 + more + (int.from_bytes(head[2:2 + more], "big") if more else head[1])
    elif head.startswith(_SSH_FILE):
        at = after(after(after(len(_SSH_FILE))))  # cipher, key derivation and its options
        left, at = int.from_bytes(_decoded(run, start, at, 4), "big") + 1, at + 4
        while left and at < size:  # the public keys and the private part
            left, at = left - 1, after(at)
        if left or place(at) not in ends:  # cut off or damaged, but still a key
            return "ssh_key", len(run)
    elif _SSH_NAME.match(head[4:]):
        field = after(after(0))
        while field <= size:
            if place(field) in ends:
                at = field
                if _SSH_NAME.match(_decoded(run, start, field + 4, 6)):  # the next key
                    break
            field = after(field)
    if not at or place(at) not in ends:
        return None, 0
    return key_kind(_decoded(run, start, 0, at)), place(at)


def _encoded_keys(text: str) -> list[Span]:
    """The keys in base64, each from the start of a line to the end of one."""
    found = []
    for m in _BASE64.finditer(text):
        lines = [one.span() for one in _LINE.finditer(text, *m.span())]
        run = "".join(text[a:b] for a, b in lines)
        ends, length = {}, 0
        for a, b in lines:
            length += b - a
            ends[length] = b
        ends[length] = m.end()
        start = free = 0
        for a, b in lines:
            if start >= free and b - a >= _FIRST_LINE and run[start] in "MbA":  # how the encodings begin
                kind, until = _key_at(run, start, ends)
                if kind:
                    found.append((kind, a, ends[until]))
                    free = until
            start += b - a
    return found


def confirmed_spans(text: str) -> list[Span]:
    """Encoded keys and signed tokens whose structure parses."""
    found = [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if _is_signed_header(m[1])]
    found += _encoded_keys(text)
    for start, end in sorted({m.span() for p in (_HEX, _ANY_HEX) for m in p.finditer(text)}):
        if (end - start) % 2 == 0 and (kind := key_kind(binascii.unhexlify(text[start:end]))):
            found.append((kind, start, end))
    return found


def _scan(frames):
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            base = base_spans(text)
            kinds = [s[0] for s in base]
            rows.append((doc_id, *(kinds.count(k) for k in BASE), digest(listed(base, BASE)),
                         listed(base + confirmed_spans(text), KINDS)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
                           ).astype({"doc_id": "Int64"})


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every whole text, one row per row of ``docs``; a null text has none.

    Returns doc_id, the counts n_assign, n_access and n_hex of the plain patterns, base_sha256
    of their spans, and all spans as kind:start:end in code points.
    """
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInPandas(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
