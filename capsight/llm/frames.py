"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsight.session import prepare, work_dir


#: Bits of the filter that spares most rows a shuffle.
FILTER_BITS = 1 << 24
#: Keys that hold over one in HOT rows are joined in SPREAD parts; there are at most HOT of them.
HOT, SPREAD = 2000, 32


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it ran, not the steps before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def gapless_rank(df: DataFrame, group: str, order: list[str], out: str,
                 part: str | None = None, parts: int = 64) -> DataFrame:
    """Number the rows of each group from 0 without gaps, a part of a group per task.

    ``part`` names a column that splits groups into parts; without it the rows are dealt to
    ``parts`` parts by the hash of ``order``. Only the row counts of the parts, a table of
    groups times parts, are added up in one place.
    """
    own = part or "_part"
    if part is None:
        df = df.withColumn(own, F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = (Window.partitionBy(group).orderBy(own)
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = (df.groupBy(group, own).agg(F.count(F.lit(1)).alias("_n"))
              .select(group, own, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy(group, own).orderBy(*order)) - 1
    ranked = (df.withColumn("_within", within)
              .join(counts, [group, own])
              .withColumn(out, (F.col("_before") + F.col("_within")).cast("long"))
              .drop("_before", "_within"))
    return ranked if part else ranked.drop(own)


def by_filter(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``keys`` (one long column), and those where it can't be.

    The keys set bits in a table of at most 2 MB, which every task can hold at any size. So only
    rows that may match have to be shuffled to be compared exactly, and most texts stay in place.
    """
    bit = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS)) + 1
    table = keys.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    place = F.bitmap_bit_position(F.col("_bit"))
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("coalesce(shiftright(_byte, cast(_place % 8 as int)) % 2 = 1, false)")
    marked = (rows.select(F.struct("*").alias("_row"), (F.pmod(key, F.lit(FILTER_BITS)) + 1).alias("_bit"))
              .withColumn("_bucket", F.bitmap_bucket_number("_bit")).join(F.broadcast(table), "_bucket", "left")
              .select("_row", byte.alias("_byte"), place.alias("_place")))
    return tuple(marked.where(which).select("_row.*") for which in (is_set, ~is_set))


def spread_join(rows: DataFrame, table: DataFrame, key: str, counts: DataFrame) -> DataFrame:
    """Join on ``key`` where a few keys may hold a large share of ``rows``.

    ``counts`` has the number of rows ``n`` of each key. The rows of the most frequent keys are
    dealt to several tasks, and what ``table`` holds for these keys is repeated for each.
    """
    total = counts.agg(F.sum("n").alias("_total"))
    hot = F.broadcast(counts.join(F.broadcast(total), F.col("n") * HOT > F.col("_total"))
                      .select(key, F.lit(SPREAD).alias("_parts")))
    part = F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)))
    parts = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    return (rows.join(hot, key, "left").withColumn("_part", part.cast("int")).drop("_parts")
            .join(table.join(hot, key, "left").withColumn("_part", parts).drop("_parts"), [key, "_part"])
            .drop("_part"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, text) isn't in ``dropped`` (doc_id, text_key)."""
    docs, stay = by_filter(docs, F.xxhash64(F.col("doc_id").cast("long"), text_key(F.col("text"))),
                           dropped.select(F.xxhash64(F.col("doc_id").cast("long"), "text_key")))
    gone = dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key"))
    same = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (text_key(docs["text"]) == gone["_gone_key"])
    return docs.join(gone, same, "left_anti").unionByName(stay)


def text_key(text: Column) -> Column:
    """A 64-bit key of a text; a null text has that of the empty text."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))
