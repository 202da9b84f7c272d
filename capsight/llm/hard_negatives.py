"""Mine hard negatives: other classes' vectors that score nearly as high as an anchor's positives.

Vectors are stored in Parquet blocks along a Hilbert curve, so a block holds neighbours, each with
a zone map: the least and greatest value per dimension. Interval arithmetic on a zone map bounds
the inner products of a whole block; a search reads a block only for the queries whose score window
and best finds so far it can still touch. Blocks and queries meet in groups of bounded size, so all
queries see all blocks without either being held whole anywhere.

Scores are exact integers. Edge cases: of equal scores the smaller id comes first; rows with the
same id count as one another's copies and never match themselves; shorter vectors are filled up
with zeros; rows without a label or vector are left out; an anchor without positives or negatives
gives no row. Components beyond ``LARGEST`` are an error, as scores would no longer be exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.llm.frames import written

#: Rows of a block, blocks that are searched together, and queries that are answered together.
BLOCK, BLOCKS, QUERIES = 4096, 32, 32768
LARGEST = 1 << 20
#: The curve runs through the first dimensions, with so many bits each.
_CURVE_DIMS, _CURVE_BITS = 15, 4
_SLICE = 1024
_ANY = 1 << 52

BLOCK_SCHEMA = ("part long, ids binary, labels binary, vectors binary, low binary, high binary")
FOUND = "anchor_id long, positive_id long, found_id long, score long"


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """The place along the Hilbert curve of points with unsigned ``bits``-bit coordinates.

    Skilling's transform (2004): undo the rotations and reflections from the highest bit down,
    then interleave the bits of all dimensions.
    """
    x, dims = points.astype(np.int64).copy(), points.shape[1]
    for bit in reversed(range(1, bits)):
        q, lower = 1 << bit, (1 << bit) - 1
        for i in range(dims):
            is_set = (x[:, i] & q) > 0
            swap = np.where(is_set, 0, (x[:, 0] ^ x[:, i]) & lower)
            x[:, 0] ^= np.where(is_set, lower, swap)
            x[:, i] ^= swap
    for i in range(1, dims):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), dtype=np.int64)
    for bit in reversed(range(1, bits)):
        flip ^= np.where((x[:, -1] & (1 << bit)) > 0, (1 << bit) - 1, 0)
    x ^= flip[:, None]
    key = np.zeros(len(x), dtype=np.int64)
    for bit in reversed(range(bits)):
        for i in range(dims):
            key = (key << 1) | ((x[:, i] >> bit) & 1)
    return key


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    out = np.zeros((len(vectors), dims))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def zone_blocks(vectors: DataFrame, dims: int, largest: int) -> DataFrame:
    """Store ``vec_id, label, vector`` in blocks along the curve, each with its zone map."""
    width = min(dims, _CURVE_DIMS)

    def keys(frames):
        for frame in frames:
            values = _matrix(frame["vector"].str[:width], width)
            places = ((values + largest) * (1 << _CURVE_BITS) / (2 * largest + 1)).astype(np.int64)
            yield frame.assign(place=hilbert_key(places, _CURVE_BITS) if width else 0)

    def pack(frames):
        count, left = 0, None
        for frame in frames:
            left = frame if left is None else pd.concat([left, frame])
            while len(left) >= BLOCK:
                yield block(left[:BLOCK], count)
                count, left = count + 1, left[BLOCK:]
        if left is not None and len(left):
            yield block(left, count)

    def block(rows, count):
        values = _matrix(rows["vector"], dims)
        return pd.DataFrame([(int(rows["task"].iloc[0]) << 32 | count // BLOCKS,
                              rows["vec_id"].to_numpy(np.int64).tobytes(), rows["label"].to_numpy(np.int64).tobytes(),
                              values.astype(np.float32).tobytes(), values.min(0).tobytes(), values.max(0).tobytes())],
                            columns=["part", "ids", "labels", "vectors", "low", "high"])

    placed = vectors.mapInPandas(keys, "vec_id long, label long, vector array<long>, place long")
    return written(placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
                   .select("vec_id", "label", "vector", F.spark_partition_id().alias("task"))
                   .mapInPandas(pack, BLOCK_SCHEMA), "vector-blocks")


class _Best:
    """The best finds of each query so far, by score and then by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -float(_ANY))
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, self.k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.scores[query[kept], rank[kept]] = scores[order][kept]
        self.ids[query[kept], rank[kept]] = ids[order][kept]


def _find(same_label: bool, k: int, dims: int, exact: type):
    """Answer one group of queries from one group of blocks."""
    def run(queries: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = [answers(queries.iloc[i:i + _SLICE], blocks) for i in range(0, len(queries), _SLICE)]
        return pd.concat(found) if found and len(blocks) else pd.DataFrame(
            columns=["anchor_id", "positive_id", "found_id", "score"])

    def answers(part, blocks):
        vectors, best = _matrix(part["vector"], dims), _Best(len(part), k)
        anchors, labels = part["anchor_id"].to_numpy(), part["label"].to_numpy()
        least, most = part["least"].to_numpy(), part["most"].to_numpy()
        low, high = (np.stack([np.frombuffer(b) for b in blocks[c]]) for c in ("low", "high"))
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        top, bottom = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        for b in np.argsort(-top.max(0)):
            block = blocks.iloc[b]
            near = np.flatnonzero((top[:, b] >= np.maximum(least, best.scores[:, -1])) & (bottom[:, b] <= most))
            if not len(near):
                continue
            ids, classes = (np.frombuffer(block[c], dtype=np.int64) for c in ("ids", "labels"))
            scores = vectors[near].astype(exact) @ np.frombuffer(block["vectors"], np.float32).reshape(
                len(ids), dims).astype(exact, copy=False).T
            fits = (classes == labels[near, None]) == same_label
            fits &= scores >= np.maximum(least, best.scores[:, -1])[near, None]
            fits &= (scores <= most[near, None]) & (ids != anchors[near, None])
            row, column = np.nonzero(fits)
            if len(row):
                best.add(near[row], scores[row, column].astype(float), ids[column])
        row, place = np.nonzero(best.scores > -_ANY)
        return pd.DataFrame({"anchor_id": anchors[row], "positive_id": part["positive_id"].to_numpy()[row],
                             "found_id": best.ids[row, place], "score": best.scores[row, place].astype(np.int64)})

    return run


def search(queries: DataFrame, blocks: DataFrame, same_label: bool, k: int, dims: int, largest: int) -> DataFrame:
    """The ``k`` best vectors of each query, with its anchor's label or with another one.

    ``queries`` have ``anchor_id, positive_id, label, vector`` and the ``least`` and ``most`` score.
    Returns ``anchor_id, positive_id, found_id, score, rank`` with ranks from 1.
    """
    exact = np.float32 if dims * largest ** 2 < 1 << 24 else np.float64
    groups = max(1, -(-queries.count() // QUERIES))
    group = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(groups))
    parts = blocks.select(F.col("part").alias("in_part")).distinct()
    everywhere = queries.withColumn("in_group", group).crossJoin(F.broadcast(parts)).groupBy("in_part", "in_group")
    for_all = blocks.withColumn("group", F.explode(F.sequence(*[F.lit(g).cast("long") for g in (0, groups - 1)])))
    found = everywhere.cogroup(for_all.groupBy("part", "group")).applyInPandas(
        _find(same_label, k, dims, exact), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """The hardest negatives of every anchor and positive, with their scores and ranks.

    ``vectors`` have ``vec_id, label, vector`` (integers). Anchors are those with an id divisible by
    ``every``; their positives are the best others of their label. Negatives have another label and
    a score of ``least_percent`` to 100 percent of the positive's.
    """
    vectors = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                              F.col("vector").cast("array<long>"))
               .where("vec_id is not null and label is not null and vector is not null"))
    dims, largest = vectors.agg(F.max(F.size("vector")), F.max(
        F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()
    dims, largest = dims or 0, largest or 0
    if largest > LARGEST:
        raise ValueError(f"components must lie within {LARGEST}, got {largest}")
    blocks = zone_blocks(vectors, dims, largest)
    anchors = vectors.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"]).select(
        F.col("vec_id").alias("anchor_id"), "label", "vector")
    whole = [F.lit(-_ANY + 1).alias("least"), F.lit(_ANY).alias("most")]
    found = written(search(anchors.select("*", F.lit(0).cast("long").alias("positive_id"), *whole), blocks,
                           True, positives, dims, largest)
                    .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("most")),
                    "positives")
    least = F.ceil(F.col("most") * least_percent / 100)
    windows = found.withColumn("least", least).where("least <= most").join(anchors, "anchor_id")
    negative = search(windows, blocks, False, negatives, dims, largest)
    return (negative.withColumnRenamed("score", "negative_score")
            .join(found.withColumnRenamed("most", "positive_score"), ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("found_id").alias("negative_id"),
                    "positive_score", "negative_score"))
