"""Removal of site boilerplate: lines that a large share of one site's pages carry.

For each site, the pages that contain a line are divided by the pages of the site; a line above the
given share is boilerplate there and leaves all pages of that site, and no page of another one.
Exact and near copies are one page in both numbers, because what copies share is their content: a
page that was copied often would otherwise lose all its lines.

Different pages are counted by line and page first, so one very large site or one very common line
never gathers in one task.  A site has at most (mean lines per page / share) boilerplate lines, so
their list fits into one row per site, whatever the size of the site.

Blank lines always stay.  Lines are equal if they are after trimming.  A NULL text stays NULL, with
no lines; pages with a NULL site form a site of their own.  Pages without words are one page, rows that
share an id too, and rows without an id are copies only if their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.similarity import near_duplicates
from fathom.llm.tables import stored


def _line_key(line):
    return F.xxhash64(F.trim(line))


def _pages(docs: DataFrame, site_col: str, id_col: str, text_col: str) -> DataFrame:
    """``(site, page, lines)`` of every row: ``page`` is the same for all copies, ``lines`` has the keys of its lines."""
    lines = F.array_distinct(F.transform(F.filter(F.split(text_col, "\n"), lambda x: F.trim(x) != ""), _line_key))
    rows = docs.select(F.col(site_col).alias("site"), F.col(id_col).alias("doc_id"), lines.alias("lines"),
                       F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("digest"))
    copies = near_duplicates(docs, id_col=id_col, text_col=text_col).where("n_shingles > 0").select("doc_id", "component_id")
    blank = F.coalesce(F.size("lines"), F.lit(0)) <= 0
    page = F.when(blank, F.lit(0)).otherwise(F.coalesce("component_id", "digest"))
    return stored(rows.join(copies, "doc_id", "left").select("site", page.alias("page"), "lines"), "pages")


def boilerplate(docs: DataFrame, site_col: str, id_col: str = "doc_id", text_col: str = "text", share: float = 0.05, least_pages: int = 2) -> DataFrame:
    """``(site, pages, lines)``: the keys of each site's boilerplate lines.

    A line needs ``least_pages`` different pages as well as more than ``share`` of its site's different pages.
    """
    pages = _pages(docs, site_col, id_col, text_col)
    totals = pages.select("site", "page").distinct().groupBy(F.col("site").alias("of_site")).agg(F.count("*").alias("pages"))
    counts = pages.select("site", "page", F.explode("lines").alias("line")).distinct().groupBy("site", "line").agg(F.count("*").alias("n"))
    common = counts.where(F.col("n") >= least_pages).join(totals, F.col("site").eqNullSafe(F.col("of_site")))
    return common.where(F.col("n") > share * F.col("pages")).groupBy("site", "pages").agg(F.collect_list("line").alias("lines"))


def _kept(text, lines):
    """The lines of a text that are not among ``lines``."""
    every = F.split(text, "\n")
    return F.when(lines.isNull(), every).otherwise(F.filter(every, lambda x: (F.trim(x) == "") | ~F.array_contains(lines, _line_key(x))))


def clean_lines(docs: DataFrame, site_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                share: float = 0.05, least_pages: int = 2) -> DataFrame:
    """The same rows and columns, with boilerplate lines taken out of the text."""
    found = boilerplate(docs, site_col, id_col, text_col, share, least_pages).alias("found")
    joined = docs.alias("docs").join(found, F.col(f"docs.`{site_col}`").eqNullSafe(F.col("found.site")), "left")
    text = F.array_join(_kept(F.col(f"docs.`{text_col}`"), F.col("found.lines")), "\n").alias(text_col)
    return joined.select(*(text if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns))


def drop_boilerplate(docs: DataFrame, site_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                     share: float = 0.05, least_pages: int = 2) -> DataFrame:
    """``doc_id``, ``site``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every row."""
    found = boilerplate(docs, site_col, id_col, text_col, share, least_pages).select(F.col("site").alias("of_site"), "lines")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    marked = rows.join(found, F.col("site").eqNullSafe(F.col("of_site")), "left").withColumn("left", _kept(F.col("text"), F.col("lines")))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    return marked.select("doc_id", "site", n_lines.alias("n_lines"), (n_lines - F.coalesce(F.size("left"), F.lit(0))).alias("n_dropped"),
                         F.array_join("left", "\n").alias("text"))
