"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, units after numbers and names (words
with a capital inside a sentence) become typed placeholders. Windows of
consecutive template words are hashed and joined with those of the benchmark.
Windows at the same distance belong to one copy of an item. It counts if a
window has its original words, or if its slots are consistent: each value of the
item stands for one value in the document.

Windows that are mostly placeholders would match too much, so they must have
their original words. An item with no other windows is also found with changed
values if its whole template matches. The window of a short item is all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import broadcast_if_small, new_job_folder, stored
from vaultsight.sources import table_path

#: Words in a window, and how many of them must not be placeholders.
WINDOW, LITERAL_WORDS = 8, 5

NUMBER, UNIT, NAME = "\u0001", "\u0002", "\u0003"
UNITS = ("%", "centimeters", "cm", "day", "days", "dollar", "dollars", "euro", "euros", "feet", "foot", "g", "gram", "grams",
         "hour", "hours", "inch", "inches", "kg", "kilograms", "kilometers", "km", "l", "liter", "liters", "m", "meter",
         "meters", "mile", "miles", "minute", "minutes", "ml", "mm", "month", "months", "pound", "pounds", "second",
         "seconds", "week", "weeks", "year", "years")
_PUNCTUATION = ".,;:!?\"'()[]{}*_`"


def _words(text: Column) -> Column:
    """Text as words that single spaces separate; a missing text has none."""
    return F.trim(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x00-\x20]+", " "))


def _plain(words: Column) -> Column:
    """Words without case and punctuation."""
    return F.lower(F.translate(words, _PUNCTUATION, ""))


def _template(words: Column) -> Column:
    """Template with as many words as the text."""
    slots = F.regexp_replace(words, r"\d+(?:[.,:/]\d+)*", NUMBER)
    slots = F.regexp_replace(slots, rf"(?<={NUMBER} ?)(?:{'|'.join(UNITS)})(?![\p{{L}}\d])", UNIT)
    slots = F.regexp_replace(slots, r"(?<=[\p{Ll},;] )\p{Lu}[\p{L}'-]*", NAME)
    return _plain(slots)


def _window_hashes(template: Column, window: Column) -> Column:
    """Hash of the words from each position on; empty if there are too few.

    The outer transform binds the split words once, or every window would split the text again.
    """
    hashes = lambda words: F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)),
                                       lambda at: F.xxhash64(F.slice(words, at, window)))
    return F.transform(F.array(F.split(template, " ")), lambda words: F.when(
        F.size(words) >= window, hashes(words)))[0]


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Hashes by which items are found, and whether they are of original words or a template.

    ``telling`` windows have enough words of their own to match as templates.
    """
    literal = lambda word: ~word.isin("", NUMBER, UNIT, NUMBER + UNIT, NAME)
    parts = F.split("template", " ")
    size = F.least(F.size(parts), F.lit(window))
    most_literal = Window.partitionBy("item", "words").orderBy(F.desc("literals"), "item_at")
    telling = F.col("literals") >= LITERAL_WORDS
    form = lambda wanted, original: F.when(wanted, F.struct(
        F.lit(original).alias("original"), F.col("both")["original" if original else "template"].alias("hash")))
    return (items.select("item", "words", parts.alias("parts"), size.alias("size"), F.posexplode(F.arrays_zip(
                _window_hashes(F.col("template"), size).alias("template"),
                _window_hashes(_plain(F.col("words")), size).alias("original"))).alias("item_at", "both"))
            .withColumn("part", F.slice("parts", F.col("item_at") + 1, F.col("size")))
            .filter(F.array_join("part", "") != "")
            .withColumn("literals", F.size(F.filter("part", literal)))
            .withColumn("place", F.row_number().over(most_literal))
            .select("item", "item_at", "size", telling.alias("telling"), F.explode(F.array_compact(F.array(
                form(telling | ((F.col("place") == 1) & (F.col("literals") > 0)), False),
                form(~telling | (F.size("parts") <= window), True)))).alias("form"))
            .select("item", "item_at", "size", "telling", "form.*"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Copies of benchmark items in documents.

    Returns the document's key, the item, first_word (position of the copy's
    first matching word in the document), n_windows (matching windows) and
    changed_slots (slots with another value than in the item). Texts and items
    without words match nothing. Repeated rows of either table are reported once.
    Rows without a key are told apart by their texts; their copies have no key either.
    """
    # Punctuation that stands alone at an item's end may be written otherwise in a document.
    item_words = F.regexp_replace(_words(F.col(item_text)), r"(?: [.,:;!?\"'()\[\]{}*_`]+)+$", "")
    # An identifier may be missing or belong to several texts.
    items = (benchmark.select(F.struct(F.col(item).alias("id"), F.xxhash64(item_words)).alias("item"),
                              item_words.alias("words")).distinct()
             .withColumn("template", _template(F.col("words"))))
    location = new_job_folder(docs.sparkSession, "decontamination")
    known = stored(_item_windows(items, window), f"{location}/windows")
    forms = sorted(map(tuple, known.select("original", "size").distinct().collect())) or [(False, window)]
    rows = (docs.select(F.col(key).alias("doc"), _words(F.col(text)).alias("words"))
            .withColumn("body", F.when(F.col("doc").isNull(), F.xxhash64("words"))))
    hashes = [_window_hashes(F.col("original" if original else "template"), F.lit(size)) for original, size in forms]
    hits = (rows.select("doc", "body", _template(F.col("words")).alias("template"), _plain(F.col("words")).alias("original"))
            .select("doc", "body", F.explode(F.array(*hashes)).alias("hashes"))
            .select("doc", "body", F.posexplode("hashes").alias("at", "hash"))
            .join(broadcast_if_small(known.drop("original", "size")), "hash")
            .select("doc", "body", "item", "at", "item_at", "telling").distinct())
    copies = (hits.groupBy("doc", "body", "item", (F.col("at") - F.col("item_at")).alias("shift"))
              .agg(F.min("item_at").alias("first"), F.max("item_at").alias("last"), F.count("*").alias("n_windows"),
                   F.max("telling").alias("telling")))

    # Only documents with a copy are read again, to compare the slots' values.
    copies = stored(copies, f"{location}/copies")
    item_size = F.size(F.split("template", " "))
    size = F.least(item_size, F.lit(window))
    start = F.when(F.col("telling"), F.col("first")).otherwise(F.greatest(F.lit(0), -F.col("shift")))
    length = F.when(F.col("telling"), F.col("last") - F.col("first") + size).otherwise(item_size - start)
    part = lambda column, start: F.slice(F.split(column, " "), start + 1, length)
    pairs = F.arrays_zip(part("template", start).alias("kind"), part("item_words", start).alias("old"),
                         part("words", start + F.col("shift")).alias("new"))
    whole = F.when(~F.col("telling") & (F.col("shift") >= 0), F.slice(
        F.split(_template(F.col("words")), " "), F.greatest(F.col("shift"), F.lit(0)) + 1, item_size)
        == F.split("template", " ")).otherwise(F.col("telling"))
    slots = F.array_distinct(F.filter(pairs, lambda x: x["kind"].rlike(f"[{NUMBER}{UNIT}{NAME}]")))
    values = F.size(F.array_distinct(F.transform("slots", lambda x: _plain(x["old"]))))
    both = F.size(F.array_distinct(F.transform("slots", lambda x: F.struct(_plain(x["old"]), _plain(x["new"])))))
    same = F.transform(pairs, lambda x: F.when(_plain(x["old"]).eqNullSafe(_plain(x["new"])), "=").otherwise("x"))
    same_row = F.col("doc").eqNullSafe(F.col("of")) & F.col("body").eqNullSafe(F.col("of_body"))
    return (rows.join(broadcast_if_small(copies.withColumnsRenamed({"doc": "of", "body": "of_body"})), same_row)
            .join(items.select("item", F.col("words").alias("item_words"), "template"), "item")
            .withColumn("slots", slots)
            .filter(((both == values) & whole) | F.array_join(same, "").contains(F.repeat(F.lit("="), size)))
            .select(F.col("doc").alias(key), F.col("item.id").alias(item),
                    (F.col("first") + F.col("shift")).alias("first_word"), "n_windows",
                    F.size(F.filter("slots", lambda x: x["old"] != x["new"])).alias("changed_slots")).distinct())


def find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of benchmark items in all documents."""
    return find_benchmark_items(spark.read.parquet(table_path(tables_dir, "documents")),
                                spark.read.parquet(table_path(tables_dir, "benchmark")))
