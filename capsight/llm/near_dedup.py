"""Near-duplicate documents: an exact Jaccard join on word n-grams with prefix filtering.

Documents with the same n-gram set are one set. The n-grams of a set are ordered from rare to
frequent, by counters over the whole corpus, and two sets can only reach the threshold if they
share an n-gram among the first few, the prefix. Sets that share one are compared in two rounds:

1. Each is compared with one hub per shared prefix n-gram, the set where it comes earliest,
   which in a group of edited copies is the least edited one. That links most of a large group
   without comparing all its pairs.
2. Pairs that share a prefix n-gram but aren't connected yet are compared as well, so that no
   connection is lost. N-grams whose sets are all connected are left out before they are paired.

Length, positional and suffix filters bound the overlap of a pair before its sets are fetched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.llm.components import components
from capsight.llm.frames import text_key, text_or_empty, written
from capsight.llm.words import mix, ngram_hashes, word_hashes

NGRAM = 5
#: Counters of n-gram frequency. They only set the order in which n-grams are tried: any order
#: gives the same result, a good one fewer comparisons.
COUNTERS = 1 << 22
#: N-grams among which a task looks for repeated ones at a time.
CHUNK = 4_000_000
#: Bits of the filter that picks the texts whose n-gram sets are built for comparison.
FILTER_BITS = 1 << 24
#: Stands for a null id where one document of a group is chosen: after every other id.
NO_ID = 2**63 - 1
#: Ranges of hash values in which the suffix filter counts n-grams, a power of two.
RANGES = 1024


def _sets(column: pa.Array):
    """The sorted distinct n-gram hashes of each text."""
    for text in column.cast(pa.binary()):
        yield np.unique(ngram_hashes(word_hashes(text.as_py()), NGRAM))


def _set_id(grams: np.ndarray) -> int:
    return int(mix(grams + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))


def _odd_ranges(grams: np.ndarray) -> np.ndarray:
    """A bit for each range of hash values: whether it holds an odd number of n-grams."""
    counts = np.bincount((grams >> np.uint64(64 - RANGES.bit_length() + 1)).astype(np.int64),
                         minlength=RANGES)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(COUNTERS)).astype(np.int64)


def _repeated(waiting: list[np.ndarray]) -> pa.RecordBatch:
    grams, n = np.unique(np.concatenate(waiting), return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(_counter(grams[n > 1])), pa.array(n[n > 1])], ["counter", "n"])


def _count_grams(batches):
    """Count the n-grams that several documents of a chunk share."""
    waiting, size = [], 0
    for batch in batches:
        for grams in _sets(batch.column("text")):
            waiting.append(grams)
            size += len(grams)
            if size > CHUNK:
                yield _repeated(waiting)
                waiting, size = [], 0
    if waiting:
        yield _repeated(waiting)


def gram_frequencies(docs: DataFrame) -> np.ndarray:
    """How frequent n-grams are over all documents, in ``COUNTERS`` numbers at any size.

    An n-gram that no two documents near each other share counts as rare.
    """
    rows = (docs.select(text_or_empty().alias("text"))
            .mapInArrow(_count_grams, "counter long, n long")
            .groupBy("counter").agg(F.least(F.sum("n"), F.lit(65535)).alias("n")).toArrow())
    counts = np.zeros(COUNTERS, dtype=np.uint16)
    counts[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _prefixes(frequencies: np.ndarray, percent: int):
    """Per document its set's id and size, and once per task and set its prefix and odd ranges."""
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            ids, sizes, prefixes, odd = [], [], [], []
            for grams in _sets(batch.column("text")):
                set_id, n = _set_id(grams), len(grams)
                ids.append(set_id)
                sizes.append(n)
                if not n or set_id in seen:
                    prefixes.append(None)
                    odd.append(None)
                    continue
                if len(seen) < 1_000_000:
                    seen.add(set_id)
                order = np.argsort(frequencies[_counter(grams)], kind="stable")
                length = n - -(-percent * n // 100) + 1
                prefixes.append(grams[order[:length]].astype(np.int64))
                odd.append(_odd_ranges(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(ids, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(odd, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "set_id", "n", "prefix", "odd"])
    return run


def _enough(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether two sets of sizes a and b with that overlap reach the threshold."""
    return (100 + percent) * overlap >= percent * (a + b)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filters for two sets that share the n-gram at their positions."""
    one, two = (F.col(f"{a}.n"), F.col(f"{a}.pos")), (F.col(f"{b}.n"), F.col(f"{b}.pos"))
    return _enough(F.least(one[0] - one[1], two[0] - two[1]), one[0], two[0], percent)


def _ordered(x: str, y: str) -> list[Column]:
    """Two sets as one pair (a, b), whichever way round they met."""
    return [F.least(f"{x}.set_id", f"{y}.set_id").alias("a"),
            F.greatest(f"{x}.set_id", f"{y}.set_id").alias("b")]


def _set_rows(chosen: np.ndarray):
    """The n-gram sets of the texts that the filter lets through."""
    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(chosen[batch.column("bit").to_numpy()]))
            for start in range(0, batch.num_rows, 200):
                sets = list(_sets(batch.column("text").slice(start, 200)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in sets], pa.int64()),
                     pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["set_id", "grams"])
    return run


def _close_enough(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: the pairs (a, b) whose counts per range of hash values allow a link.

    A range where one set has an odd number of n-grams and the other an even one holds an n-gram
    that they don't share, so these ranges bound the overlap without the sets themselves.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    known = (prefixes.where("prefix is not null").join(wanted, "set_id", "left_semi")
             .select("set_id", "n", "odd").dropDuplicates(["set_id"]))
    one, two = (known.select(F.col("set_id").alias(x), F.struct("n", "odd").alias(f"of_{x}"))
                for x in "ab")
    unshared = F.aggregate(
        F.zip_with("of_a.odd", "of_b.odd", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0), lambda total, x: total + x)
    total = F.col("of_a.n") + F.col("of_b.n")
    return (pairs.join(one, "a").join(two, "b")
            .where(_enough((total - unshared) / 2, F.col("of_a.n"), F.col("of_b.n"), percent))
            .select("a", "b"))


def _verified(pairs: DataFrame, docs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets reach the threshold; each is compared once."""
    pairs = written(pairs.distinct(), "candidate-pairs")
    pairs = written(_close_enough(pairs, prefixes, percent), "close-pairs")
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    holders = (prefixes.where("prefix is not null").join(wanted, "set_id", "left_semi")
               .groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    chosen = np.zeros(FILTER_BITS, dtype=bool)
    chosen[holders.select(bit).distinct().toArrow()["bit"].to_numpy()] = True
    sets = (docs.select("doc_id", bit, text_or_empty().alias("text"))
            .mapInArrow(_set_rows(chosen), "set_id long, grams array<long>"))
    sets = written(sets, "gram-sets")
    one, two = (sets.select(F.col("set_id").alias(x), F.col("grams").alias(f"of_{x}")) for x in "ab")
    sizes = F.size("of_a"), F.size("of_b")
    return (pairs.join(one, "a").join(two, "b")
            .where(_enough(F.size(F.array_intersect("of_a", "of_b")), *sizes, percent))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """For every document the size of its 5-word n-gram set and its near-duplicate group.

    Two documents link when 100 * intersection >= ``percent`` * union. Of shorter texts the
    whole word sequence is the one n-gram; texts without words, null ones included, link with
    nothing. Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by links,
    null ids aside), kept (whether the document stays when one of each group does; texts without
    words all stay) and text_key.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prefixes = written(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                    text_or_empty().alias("text"))
        .mapInArrow(_prefixes(gram_frequencies(docs), percent),
                    "doc_id long, text_key long, set_id long, n long, prefix array<long>, odd array<long>"),
        "prefixes")
    same_gram = Window.partitionBy("gram")
    postings = prefixes.select("set_id", "n", F.posexplode("prefix").alias("pos", "gram"))
    shared = written(
        postings.withColumns({
            "hub": F.min(F.struct("pos", "n", "set_id")).over(same_gram),
            "several": F.min("set_id").over(same_gram) != F.max("set_id").over(same_gram)})
        .where("several").drop("several").distinct(), "shared-grams")

    own = F.struct("set_id", "n", "pos")
    to_hubs = (shared.select(own.alias("own"), "hub").where("own.set_id != hub.set_id")
               .where(_may_link("own", "hub", percent)).select(_ordered("own", "hub")))
    links = _verified(to_hubs, docs, prefixes, percent)
    roots = components(links)

    known = (shared.join(roots, shared["set_id"] == roots["node"], "left")
             .where(F.col("set_id") != F.col("hub.set_id"))
             .select("gram", own.alias("own"), F.coalesce("root", "set_id").alias("root")))
    apart = (known.groupBy("gram").agg(F.min("root").alias("least"), F.max("root").alias("most"))
             .where("least < most").select("gram"))
    known = written(known.join(apart, "gram", "left_semi"), "unconnected-grams")
    left = known.select("gram", F.col("own").alias("x"), F.col("root").alias("x_root"))
    right = known.select("gram", F.col("own").alias("y"), F.col("root").alias("y_root"))
    rest = (left.join(right, "gram").where("x_root < y_root").where(_may_link("x", "y", percent))
            .select(_ordered("x", "y")))
    more = _verified(rest, docs, prefixes, percent)
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    grouped = prefixes.join(roots, prefixes["set_id"] == roots["node"], "left").select(
        "doc_id", "text_key", "n", F.coalesce("root", "set_id").alias("root"))
    stays = grouped.where("n > 0").groupBy("root").agg(
        F.min("doc_id").alias("least"), F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)), "text_key")).alias("stays"))
    return grouped.join(stays, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
        (F.col("stays").isNull() | (F.struct(F.coalesce("doc_id", F.lit(NO_ID)), "text_key") == F.col("stays")))
        .alias("kept"), "text_key")
