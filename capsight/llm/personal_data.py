"""Personal data in texts, and the words that give it away.

Patterns find email addresses, IP addresses, payment cards and phone numbers. The corpus then
tells how much each word near such an identifier reveals it: over all documents, the
information that a word carries about an identifier is compared with the identifier's own. A
word from which the identifier nearly follows, such as its holder's name, is found wherever it
occurs, so that it can be generalised or removed too.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.llm.frames import text_key, text_or_empty, written
from capsight.llm.spans import Span, digest, listed

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "term")
#: Words on each side of an identifier that may give it away.
NEAR = 8
#: Mentions of a word next to an identifier, in other texts or surroundings, that count as evidence.
LEAST_MENTIONS = 3
#: Share of an identifier's information that a word may carry.
DISCLOSURE = 0.8
#: Bits of the filter that lets possible terms through while documents are searched.
FILTER_BITS = 1 << 22

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{2,}")


def _emails(text: str) -> list[Span]:
    """Each address around an @, found from there so that long runs of letters cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(free, at + 1))
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost and not overlapping per kind."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text)
              if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _near(text: str, span: Span) -> set[str]:
    """The words next to an identifier, however far away they are."""
    size = 40 * NEAR
    # One word more than wanted has to be found, as the first one may be cut.
    while len(before := _WORD.findall(text[max(0, span[1] - size):span[1]])) <= NEAR and size < span[1]:
        size *= 2
    after = islice(_WORD.finditer(text, span[2]), NEAR)
    return {w.lower() for w in before[-NEAR:]} | {m[0].lower() for m in after}


def _scan(frames):
    for frame in frames:
        rows = []
        for text in frame["text"]:
            base = base_spans(text)
            kinds = [s[0] for s in base]
            near = [(text[s[1]:s[2]], sorted(_near(text, s))) for s in base]
            rows.append((*(kinds.count(k) for k in BASE), listed(base, BASE), near))
        columns = ["n_email", "n_ip", "n_card", "n_phone", "base", "mentions"]
        yield pd.concat([frame.drop(columns="text").reset_index(drop=True),
                         pd.DataFrame(rows, columns=columns)], axis=1)


def _count_terms(wanted: np.ndarray, copied: np.ndarray):
    """In how many texts possible terms are, leaving out texts that may have copies."""
    def run(frames):
        for frame in frames:
            counts: Counter[str] = Counter()
            for key, text in zip(frame["text_key"], frame["text"], strict=True):
                if not copied[key % FILTER_BITS]:
                    counts.update({w.lower() for w in set(_WORD.findall(text))})
            yield pd.DataFrame([(w, n) for w, n in counts.items() if wanted[_bit(w)]],
                               columns=["term", "n"]).astype({"term": object, "n": "int64"})
    return run


def _find_terms(wanted: np.ndarray):
    """The places of possible terms, one row per term and document."""
    def run(frames):
        bits: dict[str, bool] = {}
        for frame in frames:
            rows = []
            for doc_id, key, text in zip(frame["doc_id"], frame["text_key"], frame["text"], strict=True):
                places: dict[str, list[str]] = {}
                for m in _WORD.finditer(text):
                    word = m[0].lower()
                    if word not in bits:
                        if len(bits) > 500_000:
                            bits.clear()
                        bits[word] = bool(wanted[_bit(word)])
                    if bits[word]:
                        places.setdefault(word, []).append(f"term:{m.start()}:{m.end()}")
                rows += [(doc_id, key, word, found) for word, found in places.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "term", "places"]).astype(
                {"doc_id": "Int64", "text_key": "Int64"})
    return run


def _bit(word: str) -> int:
    return int(digest(word)[:12], 16) % FILTER_BITS


def _filter(bits: DataFrame) -> np.ndarray:
    """The filter with these bits set."""
    chosen = np.zeros(FILTER_BITS, dtype=bool)
    chosen[bits.distinct().toArrow()[0].to_numpy()] = True
    return chosen


def disclosing_terms(scanned: DataFrame, docs: DataFrame) -> DataFrame | None:
    """Places of the words that disclose an identifier: doc_id, text_key, places.

    Copies of a text count as one. A word that goes with several identifiers is held against
    each of them. None if no word is next to an identifier often enough.
    """
    near = (scanned.select("text_key", F.explode("mentions").alias("m"))
            .select("text_key", "m.value", F.xxhash64("m.near").alias("place"), F.explode("m.near").alias("term"))
            .groupBy("value", "term", "text_key").agg(F.countDistinct("place").alias("mentions")))
    together = (near.groupBy("value", "term").agg(F.count(F.lit(1)).alias("both"), F.sum("mentions").alias("mentions"))
                .where(F.col("mentions") >= LEAST_MENTIONS))
    values = (scanned.select("text_key", F.explode("mentions").alias("m"))
              .groupBy("m.value").agg(F.countDistinct("text_key").alias("holders")))
    keys = scanned.groupBy("text_key").agg(F.count(F.lit(1)).alias("n"))
    texts = keys.count()
    # The word may be in at most this many texts for the identifier to follow from it.
    most = F.col("both") * F.pow(texts / F.col("holders"), F.lit(1 - DISCLOSURE)) + 1e-6
    possible = written(together.join(values, "value").where(F.col("holders") < texts)
                       .groupBy("term").agg(F.max(most).alias("most")), "possible-terms")
    bit = F.conv(F.substring(F.sha2("term", 256), 1, 12), 16, 10).cast("long") % FILTER_BITS
    wanted = _filter(possible.select(bit))
    if not wanted.any():
        return None
    # Frequent words are ruled out by their number alone, before any of their places is written.
    copied = _filter(keys.where("n > 1").select(F.pmod("text_key", F.lit(FILTER_BITS))))
    keyed = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"),
                        text_or_empty().alias("text"))
    counts = (keyed.select("text_key", "text").mapInPandas(_count_terms(wanted, copied), "term string, n long")
              .groupBy("term").agg(F.sum("n").alias("n")))
    possible = written(possible.join(counts, "term", "left").where("n is null or n <= most").drop("n"), "rare-terms")
    wanted = _filter(possible.select(bit))
    if not wanted.any():
        return None
    places = written(
        keyed.mapInPandas(_find_terms(wanted), "doc_id long, text_key long, term string, places array<string>")
        .distinct(), "term-places")
    disclosing = (places.groupBy("term").agg(F.countDistinct("text_key").alias("texts")).join(possible, "term")
                  .where("texts <= most").select("term"))
    return (places.join(disclosing, "term").groupBy("doc_id", "text_key")
            .agg(F.flatten(F.collect_list("places")).alias("places")))


def _all_spans() -> Column:
    """Base and term spans in one list, ordered as ``listed`` orders them."""
    def keyed(one: Column) -> Column:
        parts = F.split(one, ":")
        kind = F.array_position(F.array(*map(F.lit, KINDS)), parts[0])
        return F.struct(parts[1].cast("long"), kind, parts[2].cast("long"), one.alias("span"))

    both = F.concat(F.filter(F.split("base", ","), lambda s: s != ""), F.col("places"))
    merged = F.array_join(F.transform(F.array_sort(F.transform(both, keyed)), lambda s: s["span"]), ",")
    return F.when(F.col("places").isNull(), F.col("base")).otherwise(merged)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every whole text, one row per row of ``docs``; a null text has none.

    Returns doc_id, the counts n_email, n_ip, n_card and n_phone of the patterns, base_sha256
    of their spans, and all spans as kind:start:end in code points.
    """
    scanned = written(
        docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"),
                    text_or_empty().alias("text"))
        .mapInPandas(_scan, "doc_id long, text_key long, n_email long, n_ip long, n_card long, n_phone long, "
                            "base string, mentions array<struct<value string, near array<string>>>"),
        "personal-data")
    terms = disclosing_terms(scanned, docs)
    if terms is None:
        found = scanned.withColumn("places", F.lit(None).cast("array<string>"))
    else:
        terms = terms.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
        found = scanned.join(terms, scanned["doc_id"].eqNullSafe(F.col("_id"))
                             & (scanned["text_key"] == F.col("_key")), "left")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base", 256).alias("base_sha256"), _all_spans().alias("spans"))


def sanitised(text: str, spans: str) -> str:
    """The text with each span replaced by its kind; ``spans`` as found above."""
    out, free = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= free:
            out += [text[free:int(start)], f"[{kind}]"]
        free = max(free, int(end))
    return "".join(out) + text[free:]
