"""Passages that repeat across documents, also with small edits, by collinear chaining.

Of every few consecutive word k-mers the one with the least hash is a seed, so texts that share
a passage share its seeds. Two neighbouring seeds together are a key, rare enough that common
phrases seldom hide a passage. Each occurrence of a key is matched with its first one in the
corpus, never with all others. The matches of two documents are chained in order with gap
costs, the best predecessor of each found in a Fenwick tree. The words around each chain are
then aligned one by one on both sides, which gives a passage its exact ends, also where the
keys in the rest of it were first used elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.llm.frames import by_filter, spread_join, text_or_empty, written
from capsight.llm.words import mix, ngram_hashes, word_hashes

KMER = 5
#: Every run of this many k-mers has a seed.
EVERY = 10
#: What a match is worth, and what each skipped word costs, on either side.
WORTH, GAP = 5.0, 0.1
#: Words on both sides of a chain that are aligned with it; longer passages have further chains.
REACH = 100
#: An edit of up to this many words is crossed if as many words as AGREE are the same after it.
EDIT, AGREE = 8, 3
#: How many equal words make up for an edited one, so four in five words of a passage are equal.
EDIT_COST = 4


def _keys(batches):
    for batch in batches:
        ids, places, keys = [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()),
                                strict=True):
            grams = ngram_hashes(word_hashes(text.as_py()), KMER)
            if len(grams) < EVERY:
                continue
            windows = np.lib.stride_tricks.sliding_window_view(grams, EVERY)
            at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
            seeds = grams[at]
            ids.append(np.full(len(at) - 1, doc_id, dtype=np.int64))
            places.append(at[:-1])
            keys.append(mix(seeds[:-1] * np.uint64(3) + seeds[1:]).astype(np.int64))
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in (keys, ids, places)], ["key", "doc_id", "at"])


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """The best chains of matches (place, other place), each in order.

    A match follows one that lies before it on both sides. Adding the gap costs up to a match
    to its score makes the best predecessor a prefix maximum over the other side's places.
    """
    matches = sorted(matches)
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in matches}))}
    tree = [(0.0, -1)] * (len(rank) + 1)
    scores, before = [], []
    waiting: list[tuple[int, tuple[float, int]]] = []
    last = None
    for i, (x, y) in enumerate(matches):
        if x != last:  # matches at one place can't follow each other
            for at, entry in waiting:
                while at < len(tree):
                    tree[at] = max(tree[at], entry)
                    at += at & -at
            waiting, last = [], x
        best, at = (0.0, -1), rank[y] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP * (x + y)
        scores.append(WORTH + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        waiting.append((rank[y], (scores[i] + GAP * (x + y), i)))
    found, used = [], set()
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _regions(places: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """The matches of two documents, best chains first, split where they are far apart on a side."""
    names = []
    for side in (0, 1):
        at = np.unique([p[side] for p in places])
        names.append(dict(zip(at.tolist(), np.cumsum(np.diff(at, prepend=at[0]) > 2 * REACH).tolist(), strict=True)))
    found: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for chain in chains(places):
        for i, j in chain:
            found.setdefault((names[0][i], names[1][j]), []).append((i, j))
    return list(found.values())


def _chain(batches):
    for batch in batches:
        rows = []
        for one, matches in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "m")), strict=True):
            partners: dict[int, list[tuple[int, int]]] = {}
            for m in matches:
                partners.setdefault(m["first_doc"], []).append((m["at"], m["first_at"]))
            for other, places in partners.items():
                rows += [(one, other, *map(list, zip(*near, strict=True))) for near in _regions(places)]
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
            ["doc_id", "first_doc", "mine", "theirs"])


def _word_numbers(batches):
    """The words of each text as 32-bit numbers, so that a part of a text is a part of the bytes."""
    for batch in batches:
        words = [word_hashes(t.as_py()).astype(np.uint32).tobytes() for t in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.binary())], ["id", "words"])


def _equal_words(x: np.ndarray, y: np.ndarray) -> int:
    """How many words are the same from the start on."""
    done, step = 0, 32
    while True:
        a, b = x[done:done + step], y[done:done + step]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        if len(differ):
            return done + int(differ[0])
        done += n
        if n < step:
            return done
        step *= 4


def extent(x: np.ndarray, y: np.ndarray) -> tuple[int, int]:
    """How many words of each side the best alignment from their starts on covers."""
    i = j = score = best = 0
    end = (0, 0)
    while True:
        run = _equal_words(x[i:], y[j:])
        i, j, score = i + run, j + run, score + run
        if score > best:
            best, end = score, (i, j)
        same = x[i:i + EDIT + AGREE, None] == y[None, j:j + EDIT + AGREE]
        rows, columns = (n - AGREE + 1 for n in same.shape)
        if min(rows, columns) < 1:
            return end
        again = np.logical_and.reduce([same[k:k + rows, k:k + columns] for k in range(AGREE)])
        skips = np.argwhere(again)
        if not len(skips):
            return end
        skip = skips[skips.max(axis=1).argmin()]
        i, j, score = i + int(skip[0]), j + int(skip[1]), score - EDIT_COST * int(skip.max())
        if score < best - EDIT_COST * EDIT:
            return end


def align(x: np.ndarray, y: np.ndarray, matches: list[tuple[int, int]],
          least_words: int) -> list[tuple[int, int, int, int]]:
    """The passages around matches: start and end on one side, then on the other."""
    found: list[tuple[int, int, int, int]] = []
    done_x, done_y = np.zeros(len(x), dtype=bool), np.zeros(len(y), dtype=bool)
    around = least_words + EDIT + AGREE
    short = set()  # what was too short once is so again between the same words
    a = b = c = d = 0
    for i, j in matches:
        if (a <= i < b and c <= j < d) or (done_x[i] and done_y[j]):
            continue
        between = (j, min(i, around), x[max(i - around, 0):i + around].tobytes())
        if between in short:
            continue
        after, before = extent(x[i:], y[j:]), extent(x[:i][::-1], y[:j][::-1])
        a, b, c, d = i - before[0], i + after[0], j - before[1], j + after[1]
        if max(b - a, d - c) < least_words:
            short.add(between)
        else:
            found.append((a, b, c, d))
            done_x[a:b] = done_y[c:d] = True
    return found


def _align(least_words: int):
    def run(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                a, c = r["a"], r["c"]
                matches = [(i - a, j - c) for i, j in zip(r["mine"], r["theirs"], strict=True)]
                for x in r["words"]:
                    for y in r["first_words"]:
                        one, other = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                        inside = [(i, j) for i, j in matches if i < len(one) and j < len(other)]
                        for i, k, j, m in align(one, other, inside, least_words):
                            rows += [(r["doc_id"], a + i, a + k, r["first_doc"]),
                                     (r["first_doc"], c + j, c + m, r["doc_id"])]
            rows = [r for r in rows if r[2] - r[1] >= least_words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)],
                ["doc_id", "start", "until", "partner"])
    return run


def _matches(docs: DataFrame) -> DataFrame:
    """Every occurrence of a key with the key's first one in the corpus, if another document has it.

    Where the first document repeats a key itself, the further places are matched with the last one.
    """
    keys = docs.mapInArrow(_keys, "key long, doc_id long, at long")
    place = F.struct("doc_id", "at")
    shared = written(
        keys.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
        .where("first.doc_id < last.doc_id"), "shared-keys")
    other = F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("last")).otherwise(F.col("first"))
    return (spread_join(keys, shared.drop("n"), "key", shared.select("key", "n")).where(place != F.col("first"))
            .select("doc_id", "at", other["doc_id"].alias("first_doc"), other["at"].alias("first_at")))


def _with_words(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The matches with the words around them on both sides; rows that repeat a doc_id give several."""
    found = found.select("*", *(F.greatest(F.array_min(places) - REACH, F.lit(0)).alias(start)
                                for places, start in (("mine", "a"), ("theirs", "c"))))
    sides = [found.select(
        "doc_id", "first_doc", "a", "c", F.col(doc).alias("id"), F.col(start).alias("start"),
        (F.array_max(places) + KMER + REACH - F.col(start)).alias("n"),
        *(F.when(F.lit(doc == "doc_id"), F.col(m)).alias(m) for m in ("mine", "theirs")))
        for doc, places, start in (("doc_id", "mine", "a"), ("first_doc", "theirs", "c"))]
    parts = sides[0].unionByName(sides[1])
    uses = written(parts.groupBy("id").agg(F.count(F.lit(1)).alias("n")), "aligned-documents")
    numbers = by_filter(docs, F.col("doc_id"), uses.select("id"))[0].mapInArrow(_word_numbers, "id long, words binary")
    words = F.substring("words", (F.col("start") * 4 + 1).cast("int"), (F.col("n") * 4).cast("int"))
    return (spread_join(parts, numbers, "id", uses).withColumn("words", words)
            .groupBy("doc_id", "first_doc", "a", "c")
            .agg(F.max("mine").alias("mine"), F.max("theirs").alias("theirs"),
                 F.collect_set(F.when(F.col("mine").isNotNull(), F.col("words"))).alias("words"),
                 F.collect_set(F.when(F.col("mine").isNull(), F.col("words"))).alias("first_words")))


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """The passages of every document that occur in another one too, with their exact ends.

    A passage has at least ``least_words`` words in common with one other document, in order,
    with edits of at most ``EDIT`` words that make up less than a fifth of it. Passages that
    overlap or touch are joined. Texts that are null or shorter than that have none, and very
    long ones are compared whole. Rows that repeat a doc_id count as one document; rows without
    doc_id are left out, and so are further columns. Returns doc_id, start and until (in
    words), and partner, the smallest doc_id it was aligned with.
    """
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).where("doc_id is not null")
    # A place has one match, so a document's matches are bounded by its own length.
    matches = _matches(docs).groupBy("doc_id").agg(
        F.collect_set(F.struct("at", "first_doc", "first_at")).alias("m"))
    found = written(matches.mapInArrow(
        _chain, "doc_id long, first_doc long, mine array<long>, theirs array<long>"), "chains")
    spans = (_with_words(found, docs)
             .mapInArrow(_align(least_words), "doc_id long, start long, until long, partner long")
             .groupBy("doc_id", "start", "until").agg(F.min("partner").alias("partner")))
    in_order = Window.partitionBy("doc_id").orderBy("start", "until")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    apart = (F.col("start") > F.max("until").over(before)).cast("int")
    return (spans.withColumn("apart", F.coalesce(apart, F.lit(0)))
            .withColumn("passage", F.sum("apart").over(in_order))
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max("until").alias("until"), F.min("partner").alias("partner"))
            .drop("passage"))
