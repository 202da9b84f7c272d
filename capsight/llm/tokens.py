"""Byte-level BPE token ids of whole texts, remembering the ids of words seen before."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import numpy as np
import tiktoken

#: How the vocabulary's authors split text before merging bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Unicode white space; the split above never joins what this one separates.
_BLANK = "\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
#: Bounds of what a task remembers: words, and characters of one.
_WORDS, _LONGEST = 400_000, 40


def vocabulary(ranks: bytes) -> dict[bytes, int]:
    """Read the content of a rank file: a base64 piece and its id per line."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}


def encoder(ranks: bytes, added: dict[str, int] | None = None) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit numbers.

    ``added`` are whole tokens outside the ranks, such as ``<|endoftext|>``; texts are cut at them
    first. What the function remembers ends with it, so a worker is free for other stages.
    """
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary(ranks),
                                 special_tokens={})
    known: dict[str, bytes] = {}

    whole = {token: np.array([i], dtype="<u4").tobytes() for token, i in (added or {}).items()}
    cut = re.compile("|".join(map(re.escape, sorted(whole, key=len, reverse=True)))) if whole else None

    def encode(text: str) -> bytes:
        out, at = [], 0
        for found in cut.finditer(text) if cut else ():
            out += [plain(text[at:found.start()]), whole[found[0]]]
            at = found.end()
        return b"".join([*out, plain(text[at:] if at else text)])

    def plain(text: str) -> bytes:
        out = []
        for chunk in _CHUNK.findall(text):
            ids = known.get(chunk)
            if ids is None:
                ids = np.array(encoding.encode_ordinary(chunk), dtype="<u4").tobytes()
                if len(chunk) <= _LONGEST and len(known) < _WORDS:
                    known[chunk] = ids
            out.append(ids)
        return b"".join(out)

    return encode
