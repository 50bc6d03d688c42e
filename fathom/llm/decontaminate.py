"""Benchmark questions in documents, also where their numbers, names or units were exchanged.

Texts are compared as templates: numbers, measuring units after a number, and capitalised words inside
a sentence become typed placeholders, case and punctuation go.  Windows of template words are joined
by hash with those of the benchmark.  An item counts as leaked where a document has most of its
windows and the exchanged values are consistent: equal values of the item stay equal in the document.

Only DataFrame operations are used.  A NULL text has no windows.  Items with fewer words than a
window are compared as a whole with windows of their own length.  Rows without an id are left out;
rows that repeat an id count once, with the smallest text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.tables import documents, stored

WINDOW = 8

NUMBER = r"(?<![\p{L}\d])\d+(?:[.,]\d+)*"
#: Words that are read as a unit after a number.
UNITS = ("%|percent|euros?|dollars?|pounds?|cents?|mm|cm|km|m|miles?|metres?|meters?|feet|inch(?:es)?|mg|g|kg|grams?|tons?|ml|l|lit(?:er|re)s?|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|kmh|mph|°c|°f")
UNIT = rf"(?i:(?<=\d ?)(?:{UNITS})(?![\p{{L}}\p{{N}}]))"
NAME = r"(?<=[\p{Ll}\p{Nd},;] )\p{Lu}\p{L}+"
#: Placeholders begin with a letter that ordinary words do not begin with.
MARK = "ª"


def template_words(text: Column) -> Column:
    """The lower-cased words of a text, with typed placeholders for names, units and numbers.

    Every placeholder begins a word and no other word begins like one, so the n-th placeholder stands for the
    n-th value that :func:`slots` finds.
    """
    text = F.translate(text, MARK, "a")
    out = F.regexp_replace(text, NAME, f"{MARK}name")
    numbers = F.regexp_replace(F.regexp_replace(out, UNIT, f" {MARK}unit "), NUMBER, f" {MARK}number")
    out = F.when(text.rlike(r"\d"), numbers).otherwise(out)
    return F.filter(F.split(F.lower(out), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def slots(text: Column, words: Column) -> Column:
    """Word position and original value of each placeholder."""
    places = F.filter(F.transform(words, lambda w, k: F.when(w.startswith(MARK), k)), lambda k: k.isNotNull())
    return F.arrays_zip(places.alias("place"), F.regexp_extract_all(F.translate(text, MARK, "a"), F.lit(f"{NAME}|{UNIT}|{NUMBER}"), F.lit(0)).alias("value"))


def _windows(words: Column, size: int) -> Column:
    """A hash of each run of ``size`` words."""
    last = F.size(words) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda k: F.xxhash64(F.slice(words, k, size))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``n_windows`` of the item, ``n_matched`` of them, and the word ``start`` in the document."""
    items = stored(benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item_text"))
                   .where("item_id IS NOT NULL AND item_text IS NOT NULL").groupBy("item_id").agg(F.min("item_text").alias("item_text"))
                   .withColumn("item_words", template_words(F.col("item_text"))).where(F.size("item_words") > 0)
                   .withColumn("size", F.least(F.size("item_words"), F.lit(WINDOW))), "benchmark")
    rows = documents(docs, id_col, text_col)
    words = rows.select("doc_id", template_words(F.col("text")).alias("words"))
    found = None
    for size, in items.select("size").distinct().collect():
        asked = items.where(F.col("size") == size).select("item_id", F.posexplode(_windows(F.col("item_words"), size)).alias("item_at", "window"))
        given = words.select("doc_id", F.posexplode(_windows(F.col("words"), size)).alias("at", "window"))
        part = given.join(asked, "window").select("doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("start"))
        found = part if found is None else found.union(part)
    if found is None:
        found = rows.selectExpr("doc_id", "0L AS item_id", "0 AS item_at", "0 AS start").limit(0)

    lined = found.groupBy("doc_id", "item_id", "start").agg(F.collect_set("item_at").alias("at"))
    place = F.struct((-F.size("at")).alias("less"), "start")
    pairs = lined.groupBy("doc_id", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("n_matched"), F.sort_array(F.collect_list(place)).alias("places"))
    total = F.size("item_words") - F.col("size") + 1
    leaks = stored(pairs.join(items, "item_id").where(F.col("n_matched") >= share * total).select(
        "doc_id", "item_id", total.alias("n_windows"), "n_matched", F.col("places")[0]["start"].alias("start"),
        F.filter("places", lambda p: (p["less"] == F.col("places")[0]["less"]) | (-p["less"] >= share * total)).alias("places"),
        slots(F.col("item_text"), F.col("item_words")).alias("asked")), "leaks")
    plain = leaks.where(F.size("asked") == 0).drop("asked", "places")
    filled = leaks.where(F.size("asked") > 0)
    return plain if filled.isEmpty() else plain.unionByName(_consistent(filled, rows))


def _consistent(leaks: DataFrame, rows: DataFrame) -> DataFrame:
    """Leaks in which equal values of the item stand for equal values in the document.

    Every place counts that has enough of the item by itself, or as much as the best one; the first that is consistent is the ``start``.
    """
    given = leaks.join(rows, "doc_id").withColumn("given", slots(F.col("text"), template_words(F.col("text"))))
    given = given.withColumn("held", F.map_from_entries("given"))

    def fits(place: Column) -> Column:
        pairs = F.transform("asked", lambda s: F.struct(s["value"].alias("asked"), F.try_element_at("held", s["place"] + place["start"]).alias("given")))
        pairs = F.array_distinct(F.filter(pairs, lambda p: p["given"].isNotNull()))
        return F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["asked"])))

    kept = given.withColumn("places", F.filter("places", fits)).where(F.size("places") > 0)
    return kept.select("doc_id", "item_id", "n_windows", "n_matched", F.col("places")[0]["start"].alias("start"))
