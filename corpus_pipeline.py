"""Documents to training sequences: quality rules, boilerplate, near copies, benchmark leaks, packing.

Each stage is a function of ``(spark, docs, base)``, where ``docs`` is what the stage before it kept and
``base`` the folder of the tables.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm import decontaminate, lines, packing, quality, similarity
from fathom.llm.jobs import corpus, tokenizer_file
from fathom.llm.tables import stored


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return docs.join(quality.apply_rules(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the boilerplate lines of their source."""
    return lines.clean_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = similarity.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id"), "doc_id", "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = decontaminate.find_leaks(docs, corpus(spark, base, "benchmark"))
    return docs.join(leaks, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence of 1024 tokens."""
    places, contents = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return places.join(contents, ["doc_id", "piece"])


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_group),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply the stages to the documents, each to the stored result of the one before."""
    docs = corpus(spark, base)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
