"""Document quality by histogram gradient-boosted trees over document statistics.

Spark's boosted trees, which bin every feature into histograms, are fitted to statistics of
labelled documents. The fitted trees are flattened into arrays, and numpy walks a batch of
documents through all of them level by level, next to where the statistics are computed.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.llm.frames import text_or_empty, written

STATISTICS = (
    "characters", "words", "word_length", "distinct_words", "top_word", "top_three_words", "lines",
    "distinct_lines", "upper", "digits", "spaces", "marks", "symbols", "sentence_ends", "commas",
    "marked_words", "longest_word", "bars", "words_per_line", "repeated_words")
TREES, DEPTH, BINS = 30, 4, 64
THRESHOLD = 0.3
_CLASS = np.zeros(256, dtype=np.int64)
for _k, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".!?", b",;:",
                             b"|", b"'\"()-", b"#$%&*+/<=>@[\\]^_`{}~"), 1):
    _CLASS[list(_bytes)] = _k


def statistics(text: str) -> list[float]:
    """The features of one whole text; shares are of its characters, words or lines."""
    data = text.encode()
    size = max(1, len(data))
    _, upper, digits, spaces, ends, commas, bars, marks, symbols = np.bincount(
        _CLASS[np.frombuffer(data, np.uint8)], minlength=9) / size
    words = text.split()
    n = max(1, len(words))
    counts = Counter(words)
    top = [c for _, c in counts.most_common(3)] or [0]
    lines = [line for line in text.split("\n") if line.strip()]
    marked = sum(1 for w in counts if not w[-1].isalnum() and w[-1] not in ".,") / max(1, len(counts))
    following = sum(a == b for a, b in zip(words, words[1:])) / n
    return [np.log1p(len(text)), np.log1p(len(words)), len(text) / n, len(counts) / n, top[0] / n,
            sum(top) / n, np.log1p(len(lines)), len(set(lines)) / max(1, len(lines)), upper, digits,
            spaces, marks, symbols, ends, commas, marked, np.log1p(max(map(len, words), default=0)),
            bars, np.log1p(n / max(1, len(lines))), following]


def _measure(frames):
    for frame in frames:
        yield pd.DataFrame({"label": frame["label"], "features": [statistics(t) for t in frame["text"]]})


def held_out() -> Column:
    """Documents that are never learned from: one in five, by the checksum of their id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def _flatten(model, width: int) -> dict[str, np.ndarray]:
    """The trees as arrays (tree, node): feature, threshold, first child and value.

    Spark describes a tree as nested If and Else lines; node 0 is the root, the child for
    larger values follows that for smaller ones, and a leaf is its own child.
    """
    trees = []
    for tree in model.trees:
        nodes, path = [[0, np.inf, 0, 0.0]], [0]
        for line in tree.toDebugString.splitlines()[1:]:
            if rule := re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line):
                node = path.pop()
                nodes[node][:3] = [int(rule[1]), float(rule[2]), len(nodes)]
                path += [len(nodes) + 1, len(nodes)]
                nodes += [[0, np.inf, len(nodes), 0.0], [0, np.inf, len(nodes) + 1, 0.0]]
            elif leaf := re.match(r"\s*Predict: (\S+)", line):
                nodes[path.pop()][3] = float(leaf[1])
        trees.append(nodes + [[0, np.inf, 0, 0.0]] * (width - len(nodes)))
    feature, threshold, child, value = np.array(trees).transpose(2, 0, 1)
    return {"feature": feature.astype(np.int64), "threshold": threshold, "child": child.astype(np.int64),
            "value": value * np.array(model.treeWeights)[:, None]}


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> dict[str, np.ndarray] | None:
    """Fit the trees to about ``most_rows`` labelled documents, chosen by hash.

    ``labels`` has doc_id and quality (0 or 1). Without any label there is no model.
    """
    known = labels.select(F.col("doc_id"), F.col("quality").cast("double").alias("label")).dropna()
    share = min(1.0, most_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    rows = written(
        docs.where(~held_out()).select("doc_id", text_or_empty().alias("text")).join(known, "doc_id")
        .select("label", "text").mapInPandas(_measure, "label double, features array<double>"),
        "labelled-statistics").select("label", array_to_vector("features").alias("features"))
    if rows.isEmpty():
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, seed=1).fit(rows.coalesce(4))
    return _flatten(model, 2 ** (DEPTH + 1) - 1)


def probabilities(model: dict[str, np.ndarray] | None, features: np.ndarray) -> np.ndarray:
    """Walk all rows through all trees at once."""
    if model is None:
        return np.full(len(features), 0.5)
    trees = np.arange(len(model["value"]))
    node = np.zeros((len(features), len(trees)), dtype=np.int64)
    for _ in range(DEPTH):
        value = np.take_along_axis(features, model["feature"][trees, node], axis=1)
        child = model["child"][trees, node]
        node = child + (value > model["threshold"][trees, node])
    return 1 / (1 + np.exp(-2 * model["value"][trees, node].sum(axis=1)))


def _score(model):
    def run(frames):
        for frame in frames:
            features = np.array([statistics(t) for t in frame["text"]]).reshape(len(frame), len(STATISTICS))
            yield frame.drop(columns="text").assign(score=probabilities(model, features))
    return run


def score(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """Score every whole text; null counts as empty, and without a model every score is 0.5.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``THRESHOLD`` on).
    """
    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), text_or_empty().alias("text"))
            .mapInPandas(_score(model), "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
