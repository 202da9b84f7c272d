"""Exact duplicates through an index of live text digests behind cuckoo filters.

The index is a table. Digests are dealt to slices by hash; each slice is a cuckoo filter of
16-bit fingerprints, four to a bucket, whose buckets also hold the full SHA-256 digests. A
digest whose fingerprint is in neither of its two buckets is certainly new. A hit is verified
against the digests stored in the bucket, so a fingerprint collision never merges two texts.
Entries can be deleted, and a slice that overflows doubles its buckets and is refilled from
the stored digests. Updating the index costs one shuffle of digests, never of texts.
"""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.llm.frames import by_filter, text_or_empty, written

BUCKET_SLOTS = 4
MAX_MOVES = 200
#: Stands for a null id while ids are compared: below every other id.
NO_ID = -(2**63)

INDEX_SCHEMA = ("slice long, buckets int, place int, digest binary, keep_id long, keep_row long, "
                "copies long")
LIVE, INSERT, DELETE = 0, 1, 2


class CuckooSlice:
    """A cuckoo filter whose buckets also hold the digests and what is known of each."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.prints = [0] * (buckets * BUCKET_SLOTS)
        self.entries: list[list | None] = [None] * (buckets * BUCKET_SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & (self.buckets - 1))

    def find(self, digest: bytes) -> int | None:
        """The place of a digest: fingerprint hits are verified against the stored digest."""
        mark, *both = self._places(digest)
        for bucket in both:
            for place in range(bucket * BUCKET_SLOTS, (bucket + 1) * BUCKET_SLOTS):
                if self.prints[place] == mark and self.entries[place][0] == digest:
                    return place
        return None

    def insert(self, digest: bytes, keep: tuple[int, int], copies: int) -> None:
        place = self.find(digest)
        if place is None:
            self._add([digest, keep, copies])
        else:
            entry = self.entries[place]
            entry[1], entry[2] = max(entry[1], keep), entry[2] + copies

    def delete(self, digest: bytes) -> bool:
        place = self.find(digest)
        if place is None:
            return False
        self.prints[place], self.entries[place] = 0, None
        return True

    def restore(self, place: int, entry: list) -> None:
        self.prints[place], self.entries[place] = self._places(entry[0])[0], entry

    def _add(self, entry: list) -> None:
        mark, bucket, other = self._places(entry[0])
        for candidate in (bucket, other):
            if self._put(candidate, mark, entry):
                return
        for move in range(MAX_MOVES):
            place = bucket * BUCKET_SLOTS + move % BUCKET_SLOTS
            self.prints[place], mark = mark, self.prints[place]
            self.entries[place], entry = entry, self.entries[place]
            bucket = self._other(bucket, mark)
            if self._put(bucket, mark, entry):
                return
        self._grow(entry)

    def _put(self, bucket: int, mark: int, entry: list) -> bool:
        for place in range(bucket * BUCKET_SLOTS, (bucket + 1) * BUCKET_SLOTS):
            if not self.prints[place]:
                self.prints[place], self.entries[place] = mark, entry
                return True
        return False

    def _grow(self, homeless: list) -> None:
        stored = [e for e in self.entries if e is not None] + [homeless]
        self.__init__(self.buckets * 2)
        for entry in stored:
            self._add(entry)


def _update_slice(rows: pd.DataFrame) -> pd.DataFrame:
    """Apply the changes of one slice to its stored entries: deletions first, then insertions."""
    live = rows[rows["change"] == LIVE]
    added = int((rows["change"] == INSERT).sum())
    room = 2 ** max(1, math.ceil(math.log2((len(live) + added + 1) / BUCKET_SLOTS / 0.9)))
    index = CuckooSlice(int(live["buckets"].iloc[0]) if len(live) else room)
    for r in live.itertuples(index=False):
        index.restore(int(r.place), [bytes(r.digest), (r.keep_id, r.keep_row), r.copies])
    for digest in rows.loc[rows["change"] == DELETE, "digest"]:
        index.delete(bytes(digest))
    new = rows[rows["change"] == INSERT]
    for r in new[["digest", "keep_id", "keep_row", "copies"]].itertuples(index=False, name=None):
        index.insert(bytes(r[0]), (r[1], r[2]), r[3])
    slice_no = int(rows["slice"].iloc[0])
    return pd.DataFrame(
        [(slice_no, index.buckets, place, e[0], *e[1], e[2])
         for place, e in enumerate(index.entries) if e is not None],
        columns=["slice", "buckets", "place", "digest", "keep_id", "keep_row", "copies"])


def _combine_copies(batches):
    """Collapse the copies within each batch, so a text held by many rows travels as few."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by(
            [("keep_id", "ascending"), ("keep_row", "ascending")])
        out = table.group_by("digest", use_threads=False).aggregate(
            [("keep_id", "last"), ("keep_row", "last"), ("keep_row", "count")])
        yield from out.select(["digest", "keep_id_last", "keep_row_last", "keep_row_count"]) \
            .rename_columns(["digest", "keep_id", "keep_row", "copies"]).to_batches()


def update_index(index: DataFrame | None, rows: DataFrame, removed: DataFrame | None = None,
                 slices: int = 1) -> DataFrame:
    """The index after deleting the digests of ``removed`` and inserting those of ``rows``.

    ``rows`` has digest, keep_id and keep_row; ``removed`` has digest. ``index`` is a table as
    this function returns it, or None for an empty one; ``slices`` must stay the same for the
    life of an index. Removing a digest that isn't live changes nothing.
    """
    slice_no = F.pmod(F.xxhash64("digest"), F.lit(slices)).alias("slice")
    unplaced = [F.lit(None).cast("int").alias(c) for c in ("buckets", "place")]
    changes = (rows.select("digest", "keep_id", "keep_row")
               .mapInArrow(_combine_copies, "digest binary, keep_id long, keep_row long, copies long")
               .select(slice_no, *unplaced, "digest", "keep_id", "keep_row", "copies",
                       F.lit(INSERT).alias("change")))
    if removed is not None:
        zero = [F.lit(0).cast("long").alias(c) for c in ("keep_id", "keep_row", "copies")]
        changes = changes.unionByName(removed.select(
            slice_no, *unplaced, "digest", *zero, F.lit(DELETE).alias("change")))
    if index is not None:
        changes = changes.unionByName(index.withColumn("change", F.lit(LIVE)))
    return changes.groupBy("slice").applyInPandas(_update_slice, INDEX_SCHEMA)


def text_digests(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its SHA-256 digest and a row number that breaks ties."""
    return docs.select(
        "doc_id", F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
        F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("keep_id"),
        F.monotonically_increasing_id().alias("keep_row"))


def exact_duplicates(docs: DataFrame, rows_per_slice: int = 40_000) -> DataFrame:
    """For every document, the one that stays of all documents with the same text.

    The largest doc_id stays; of rows that repeat both text and doc_id, one. A null text counts
    as empty, a null doc_id as smaller than any other, and an empty table gives no rows.
    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    rows = written(text_digests(docs), "text-digests")
    slices = max(1, math.ceil(rows.count() / rows_per_slice))
    index = update_index(None, rows, slices=slices).select(
        "digest", F.col("keep_id").alias("of_id"), F.col("keep_row").alias("of_row"), "copies")
    return rows.join(index, "digest").select(
        "doc_id",
        F.when(F.col("of_id") != NO_ID, F.col("of_id")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("keep_row") == F.col("of_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Of rows that repeat both text and doc_id but differ elsewhere, any one stays.
    """
    found = exact_duplicates(docs)
    copies = written(found.groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("any_kept"), F.count(F.lit(1)).alias("rows")).where("not any_kept or rows > 1"), "copies")
    # The documents' own columns lie in a struct, so none can clash with those of the copies.
    whole = docs.select(F.struct("*").alias("row"), F.sha2(text_or_empty(), 256).alias("sha"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256"))
    whole, single = by_filter(whole, F.xxhash64("row.doc_id", "sha"), copies.select(F.xxhash64("doc_id", "text_sha256")))
    stay = whole.join(copies, same, "left_anti").unionByName(single).select("row.*")
    repeated = copies.where("any_kept")
    if repeated.isEmpty():
        return stay
    return stay.unionByName(whole.join(repeated, same).dropDuplicates(["doc_id", "sha"]).select("row.*"))
