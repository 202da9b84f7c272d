"""Benchmark questions in a corpus, also where their numbers, names or units were changed.

Texts are reduced to templates: numbers, units and names become typed placeholders, one token
for one token. Every run of ``WINDOW`` template tokens of a benchmark item, at every offset,
is hash-joined with the corpus cut into consecutive windows of that length, so a copied
passage of twice that length always meets, wherever it starts, at a fraction of the rows.
Matches that keep the same distance belong to one copy; it counts when it covers enough of
the item and its slots are consistent: one value in the item is one value in the document.
Everything is built-in column expressions; no text leaves the JVM and none is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.llm.frames import text_key, text_or_empty, written

WINDOW = 4
#: Share of an item's windows that a copy must hold, and the least number of them.
COVERAGE = 0.6
LEAST_WINDOWS = 2

NUMBER = r"[+-]?[0-9]+(?:[.,:/][0-9]+)*"
NUMBER_WORD = (r"\b(?:one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|twenty|"
               r"thirty|forty|fifty|sixty|seventy|eighty|ninety|hundred|thousand|million)\b")
UNIT = (r"(?:(?<=<n>)|(?<=<n> ))(?:km|cm|mm|m|kg|mg|g|lb|oz|ml|l|s|ms|min|h|hz|khz|mhz|kb|mb|gb|tb|"
        r"w|kw|v|a|pa|j|kj|mph|kmh|usd|eur|%|°c|°f|"
        r"meters?|metres?|miles?|feet|inches|grams?|kilograms?|pounds?|liters?|litres?|"
        r"seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent)"
        r"(?![\p{L}\p{N}])")
#: A capitalised word that doesn't start a sentence.
NAME = r"(?<=[\p{Ll}\p{N},;] )\p{Lu}\p{Ll}+"


def template_tokens(text: Column) -> tuple[Column, Column]:
    """The words of a text and, word by word, those of its template."""
    plain = F.trim(F.regexp_replace(text, r"\s+", " "))
    template = F.regexp_replace(plain, NAME, "<p>")
    template = F.regexp_replace(F.lower(template), NUMBER, "<n>")
    template = F.regexp_replace(template, NUMBER_WORD, "<n>")
    template = F.regexp_replace(template, UNIT, "<u>")
    return F.split(plain, " "), F.split(template, " ")


def _windows(texts: DataFrame, key: str, stride: int) -> DataFrame:
    """One row per window: the key, its number of words, start, hash and slot values."""
    words, template = template_tokens(text_or_empty())
    last = F.size("template") - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(stride))).otherwise(
        F.array().cast("array<int>"))

    def window(start: Column) -> Column:
        part = F.slice("template", start + 1, WINDOW)
        slots = F.filter(
            F.arrays_zip(part.alias("t"), F.slice("words", start + 1, WINDOW).alias("w")),
            lambda one: one["t"].rlike("<[nup]>"))
        return F.struct(
            start.alias("start"), F.xxhash64(part).alias("window"),
            F.when(F.array_join(part, " ").contains("<"), F.transform(slots, lambda s: s["w"]))
            .alias("slots"))

    return (texts.select(key, text_key(F.col("text")).alias("text_key"),
                         words.alias("words"), template.alias("template"))
            .select(key, "text_key", F.size("template").alias("n_words"),
                    F.explode(F.transform(starts, window)).alias("w"))
            .select(key, "text_key", "n_words", "w.*"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold benchmark items, one row per document text and item.

    ``benchmark`` has item_id and text. Items too short for two windows at any offset (under
    ``3 * WINDOW - 1`` words) need one window less, and those under ``2 * WINDOW - 1`` words
    can't be told from ordinary phrases and are never reported. Null and empty texts hold
    nothing; repeated rows give one row. Returns doc_id, text_key, item_id, coverage (share of
    the item's expected windows) and reworded (whether a slot has another value).
    """
    items = written(_windows(benchmark, "item_id", 1).where(2 * WINDOW - 1 <= F.col("n_words"))
                    .select("item_id", "window", F.col("n_words").alias("item_words"),
                            F.col("start").alias("item_start"), F.col("slots").alias("item_slots")),
                    "benchmark-windows")
    expected = F.floor((F.col("item_words") - WINDOW + 1) / WINDOW)
    pairs = F.flatten(F.collect_set(F.arrays_zip(
        F.col("item_slots").alias("item"), F.col("slots").alias("doc"))))
    found = (_windows(docs, "doc_id", WINDOW).join(items, "window")
             .withColumn("shift", F.col("start") - F.col("item_start"))
             .groupBy("doc_id", "text_key", "item_id", "item_words", "shift")
             .agg(F.countDistinct("start").alias("windows"),
                  F.array_distinct(pairs).alias("slots")))
    consistent = F.size(F.array_distinct(F.transform("slots", lambda s: s["item"]))) == F.size("slots")
    reworded = F.exists("slots", lambda s: s["item"] != s["doc"])
    return (found.where(consistent)
            .where((F.col("windows") >= F.least(F.lit(LEAST_WINDOWS), expected))
                   & (F.col("windows") >= COVERAGE * expected))
            .groupBy("doc_id", "text_key", "item_id")
            .agg(F.least(F.lit(1.0), F.max(F.col("windows") / expected)).alias("coverage"),
                 F.min(reworded).alias("reworded")))
