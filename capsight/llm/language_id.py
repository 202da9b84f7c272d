"""Language identification by unigrams over word pieces, summed over all segmentations.

For each language a probability is learned for every piece of a fixed public vocabulary, by
expectation maximisation over labelled documents. A word's probability in a language is the
sum over all ways to segment it into pieces, by a forward pass; a text's is the product over
its words. Words are scored in blocks of equal length with numpy, and each task remembers the
words it has scored.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.llm.frames import text_key, text_or_empty, written
from capsight.llm.tokens import vocabulary

UNKNOWN = "und"
#: Runs of letters; longer ones are scored in parts.
_WORD = re.compile(r"[^\W\d_]{1,16}")
_ROUNDS = 3
_SMOOTHING = 0.01
#: Piece probabilities are scaled by this per byte, so long words don't vanish.
_SCALE = 32.0
_REMEMBERED = 300_000


class Pieces:
    """The vocabulary's lower-case letter pieces as a trie of arrays, for many words at once."""

    def __init__(self, ranks: bytes):
        pieces = [p for p in vocabulary(ranks) if len(p) > 1 and self._letters(p)]
        letters = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        used = np.unique(letters)
        self.symbol = np.zeros(256, dtype=np.int64)  # 0 stands for every other byte
        self.symbol[used] = np.arange(1, len(used) + 1)
        # Every symbol is a piece too, so any word can be segmented.
        width = len(used) + 1
        sizes = np.array([1] * width + [len(p) for p in pieces])
        symbols = np.zeros((len(sizes), sizes.max()), dtype=np.int64)
        symbols[:width, 0] = np.arange(width)
        symbols[width:][np.arange(sizes.max()) < sizes[width:, None]] = self.symbol[letters]
        # One level of the trie at a time: the children are the distinct (node, symbol) pairs.
        node, nodes, levels = np.zeros(len(sizes), dtype=np.int64), 1, []
        for depth in range(sizes.max()):
            rows = np.flatnonzero(sizes > depth)
            edges, to = np.unique(node[rows] * width + symbols[rows, depth], return_inverse=True)
            node[rows] = nodes + to
            levels.append((edges, nodes))
            nodes += len(edges)
        self.next = np.zeros((nodes, width), dtype=np.int32)
        for edges, first in levels:
            self.next.ravel()[edges] = np.arange(first, first + len(edges))
        self.piece = np.full(nodes, -1, dtype=np.int32)
        self.piece[node] = np.arange(len(sizes))
        self.scale = _SCALE ** sizes.astype(float)

    @staticmethod
    def _letters(piece: bytes) -> bool:
        try:
            text = piece.decode()
        except UnicodeDecodeError:
            return False
        text = text.removeprefix(" ")
        return text.isalpha() and text == text.lower()

    def arcs(self, words: np.ndarray):
        """All places where a piece fits: start, end, rows of ``words`` and their pieces."""
        length = words.shape[1]
        for start in range(length):
            rows, node = np.arange(len(words)), np.zeros(len(words), dtype=np.int32)
            for end in range(start, length):
                node = self.next[node, words[rows, end]]
                alive = node > 0
                rows, node = rows[alive], node[alive]
                if not len(rows):
                    break
                piece = self.piece[node]
                fits = piece >= 0
                if fits.any():
                    yield start, end + 1, rows[fits], piece[fits]

    def blocks(self, words: list[str]):
        """The words, each after a blank, as symbol matrices of equal length."""
        coded = [(" " + w).encode() for w in words]
        lengths = np.array([len(w) for w in coded])
        for length in np.unique(lengths):
            for rows in np.array_split(where := np.flatnonzero(lengths == length), len(where) // 20_000 + 1):
                data = np.frombuffer(b"".join(coded[i] for i in rows), dtype=np.uint8)
                yield rows, self.symbol[data].reshape(len(rows), length)

    def forward(self, words: np.ndarray, scaled: np.ndarray) -> np.ndarray:
        """Probability of each prefix (length + 1, words, languages) over all segmentations."""
        total = np.zeros((words.shape[1] + 1, len(words), scaled.shape[1]))
        total[0] = 1
        for start, end, rows, piece in self.arcs(words):
            total[end, rows] += total[start, rows] * scaled[piece]
        return total

    def expected(self, words: np.ndarray, weights: np.ndarray, scaled: np.ndarray) -> np.ndarray:
        """Expected uses of each piece per language, given how often each has each word."""
        before = self.forward(words, scaled)
        after, arcs = np.zeros_like(before), list(self.arcs(words))
        after[-1] = weights / np.maximum(before[-1], 1e-300)
        counts = np.zeros_like(scaled)
        for start, end, rows, piece in reversed(arcs):
            flow = after[end, rows] * scaled[piece]
            after[start, rows] += flow
            flow *= before[start, rows]
            for k in range(scaled.shape[1]):
                counts[:, k] += np.bincount(piece, flow[:, k], len(scaled))
        return counts


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _count_words(frames):
    for frame in frames:
        for k, texts in frame.groupby("k")["text"]:
            counts = pd.Series([w for t in texts for w in _words(t)], dtype=object).value_counts()
            yield pd.DataFrame({"k": k, "word": counts.index, "n": counts.to_numpy()})


def _expect(ranks: bytes, model: np.ndarray):
    """Expected piece counts of one task's words, at most one row per piece and language."""
    def run(frames):
        pieces, total = Pieces(ranks), np.zeros_like(model)
        for frame in frames:
            weights = np.zeros((len(frame), model.shape[1]))
            weights[np.arange(len(frame)), frame["k"]] = frame["n"]
            for rows, words in pieces.blocks(list(frame["word"])):
                total += pieces.expected(words, weights[rows], model)
        piece, k = np.nonzero(total)
        yield pd.DataFrame({"piece": piece, "k": k, "n": total[piece, k]})
    return run


def learn(docs: DataFrame, ranks: bytes, per_language: int = 500) -> tuple[list[str], np.ndarray]:
    """Learn the languages in ``lang`` and the scaled probability of each piece in each.

    About ``per_language`` documents of each language, chosen by hash, are enough to learn
    from; smaller languages are used whole. Rows without text or language are left out.
    """
    labelled = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"), "doc_id").dropna(
        subset=["lang", "text"])
    counts = sorted(map(tuple, labelled.groupBy("lang").count().collect()))
    languages = [lang for lang, _ in counts]
    pieces = Pieces(ranks)
    model = np.repeat(pieces.scale[:, None] / len(pieces.scale), len(languages), axis=1)
    if not languages:
        return [], model
    shares = docs.sparkSession.createDataFrame(
        [(lang, k, min(1.0, per_language / n)) for k, (lang, n) in enumerate(counts)],
        "lang string, k int, share double")
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    words = written(
        labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("k", "text")
        .mapInPandas(_count_words, "k int, word string, n long")
        .groupBy("k", "word").agg(F.sum("n").alias("n")), "language-words")
    for _ in range(_ROUNDS):
        used = (words.mapInPandas(_expect(ranks, model), "piece int, k int, n double")
                .groupBy("piece", "k").agg(F.sum("n").alias("n")).toPandas())
        expected = np.full_like(model, _SMOOTHING)
        expected[used["piece"], used["k"]] += used["n"]
        model = expected / expected.sum(axis=0) * pieces.scale[:, None]
    return languages, model


def _score(ranks: bytes, languages: list[str], model: np.ndarray):
    def run(frames):
        pieces, places, table = Pieces(ranks), {}, np.empty((0, len(languages)))
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start:start + 500]
                texts = [_words(t) for t in part["text"]]
                if len(places) > _REMEMBERED:
                    places, table = {}, table[:0]
                new = list({w for words in texts for w in words if w not in places})
                scores = np.empty((len(new), len(languages)))
                for rows, words in pieces.blocks(new) if new else ():
                    scores[rows] = np.log(np.maximum(pieces.forward(words, model)[-1], 1e-300))
                places.update(zip(new, range(len(table), len(table) + len(new)), strict=True))
                table = np.concatenate([table, scores])
                found, sure = [], []
                for words in texts:
                    if not languages or not any(c.isalpha() for w in words for c in w):
                        found.append(UNKNOWN)
                        sure.append(0.0)
                        continue
                    total = table[np.fromiter(map(places.__getitem__, words), np.int64, len(words))].sum(0)
                    best = int(np.argmax(total))
                    found.append(languages[best])
                    sure.append(float(1 / np.exp(total - total[best]).sum()))
                yield part.drop(columns="text").assign(lang_pred=found, score=sure)
    return run


def held_out() -> Column:
    """Documents that are never learned from: one in three, by the checksum of their id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def identify(docs: DataFrame, ranks: bytes, languages: list[str], model: np.ndarray) -> DataFrame:
    """The likeliest language of each whole text and its posterior probability.

    Texts that are null or have no letter are ``und`` with score 0, as is everything when no
    language was learned. Returns doc_id, held_out, text_key, lang_pred and score.
    """
    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"),
                        text_key(F.col("text")).alias("text_key"), text_or_empty().alias("text"))
            .mapInPandas(_score(ranks, languages, model),
                         "doc_id long, held_out boolean, text_key long, lang_pred string, score double"))
