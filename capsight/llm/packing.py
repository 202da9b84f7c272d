"""Documents packed into fixed-length training sequences by cutting-stock column generation.

Documents are cut only where they fill whole sequences; what remains of each is one piece. A
histogram of piece lengths, whose size doesn't depend on the corpus, is all that reaches the
driver. A linear program over packing patterns covers it: a knapsack dynamic program prices
new patterns until none helps. Patterns are rounded down, the few pieces left over packed by
best fit, and Spark hands the patterns to the pieces by their rank within each length class.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.llm.frames import gapless_rank, text_or_empty, written
from capsight.llm.tokens import encoder

SEQUENCE = 1024
#: Lengths are packed as multiples of this; at most 7 tokens of a piece's room stay empty.
STEP = 8
END_OF_TEXT = 0
#: Stop adding patterns once the linear program is provably within this share of its optimum.
TOLERANCE = 5e-3


def _pieces(ranks: bytes, length: int, added: dict[str, int] | None):
    def run(batches):
        encode = encoder(ranks, added)
        end = END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encode(text) + end
                total = len(ids) // 4
                rows += [(doc_id, at, min(length, total - at),
                          zlib.crc32(ids[4 * at:4 * (at + length)]), total)
                         for at in range(0, total, length)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else
                [pa.array([], pa.int64())] * 5, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def _best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits: an unbounded knapsack by dynamic programming."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(sizes, space, side="right")
        best[space] = best[space - 1]
        if fits:
            worth = best[space - sizes[:fits]] + values[:fits]
            top = int(np.argmax(worth))
            if worth[top] > best[space] + 1e-12:
                best[space], last[space] = worth[top], top
    pattern, space = np.zeros(len(sizes), dtype=np.int64), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
    return float(best[room]), pattern


def packing_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces per size) and how often each is used, together holding every piece.

    ``sizes`` are distinct, ascending and at most ``room``; ``counts`` says how many pieces
    have each.
    """
    if not len(sizes):
        return []
    basis = np.diag(room // sizes).astype(float)
    times = counts / np.diag(basis)
    least = sizes @ counts / room
    while times.sum() > (1 + TOLERANCE) * least:
        duals = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(sizes, duals, room)
        if value <= 1 + TOLERANCE:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        ratios = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratios))
        step = ratios[out]
        times = np.maximum(times - step * change, 0)
        times[out], basis[:, out] = step, pattern
    used = np.floor(times + 1e-9).astype(np.int64)
    patterns = [(basis[:, i].round().astype(np.int64), int(n)) for i, n in enumerate(used) if n]
    left = counts - sum((p * n for p, n in patterns), np.zeros_like(counts))
    for i in np.flatnonzero(left < 0):  # a rounding error in the program: use one pattern less
        while left[i] < 0:
            k = next(k for k, (p, n) in enumerate(patterns) if p[i] and n)
            patterns[k] = (patterns[k][0], patterns[k][1] - 1)
            left = left + patterns[k][0]
    return patterns + _best_fit(sizes, left, room)


def _best_fit(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Fill one sequence after another with the largest pieces that still fit."""
    counts, out = counts.copy(), []
    while counts.any():
        pattern, space = np.zeros_like(counts), room
        for i in np.flatnonzero(counts)[::-1]:
            take = min(int(counts[i]), int(space // sizes[i]))
            pattern[i], space = take, space - take * sizes[i]
        times = int((counts[pattern > 0] // pattern[pattern > 0]).min())
        counts -= pattern * times
        out.append((pattern, times))
    return out


def pack(docs: DataFrame, ranks: bytes, added: dict[str, int] | None = None,
         length: int = SEQUENCE) -> DataFrame:
    """Pack the token ids of all documents, each followed by id 0, into sequences.

    ``ranks`` is the content of a byte-level BPE rank file, ``added`` the vocabulary's whole tokens
    and their ids. A null text is an empty one, whose
    only token is the closing id; repeated rows are packed as often as they come; an empty
    table gives no rows. Returns per piece doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.
    """
    pieces = written(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .mapInArrow(_pieces(ranks, length, added), "doc_id long, start long, length long, "
                                            "ids_crc32 long, doc_tokens long")
        .withColumn("size", F.ceil(F.col("length") / STEP)), "token-pieces")
    histogram = pieces.groupBy("size").count().orderBy("size").toArrow()
    sizes, counts = (histogram[c].to_numpy().astype(np.int64) for c in ("size", "count"))
    rows, taken, sequence = [], np.zeros_like(counts), 0
    for pattern, times in packing_patterns(sizes, counts, length // STEP):
        for i in np.flatnonzero(pattern):
            first, copies = int(taken[i]), int(pattern[i])
            taken[i] += copies * times
            rows.append((int(sizes[i]), first, int(taken[i]), copies, sequence))
        sequence += times
    # At most a few rows for each of the length classes, however many documents there are.
    plan = pieces.sparkSession.createDataFrame(
        rows, "size long, first long, until long, copies long, sequence long")
    ranked = gapless_rank(pieces, "size", ["doc_id", "start", "ids_crc32"], "rank")
    placed = (ranked.join(F.broadcast(plan), "size")
              .where("rank >= first and rank < until")
              .withColumn("sequence_id", F.expr("sequence + (rank - first) div copies")))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
