"""Spans found in texts: the shared shape of the personal-data and secret searches."""

from __future__ import annotations

import hashlib

#: kind, first code point, code point after the last.
Span = tuple[str, int, int]


def listed(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """The spans as kind:start:end by start, then by the order of ``kinds``, comma-joined."""
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
