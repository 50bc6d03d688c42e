"""The named jobs of text preparation over the corpus tables, each ``(spark, base) -> DataFrame``.

``base`` is the folder with ``<table>.parquet``; tokenizer files are looked up in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm import decontaminate, language, lines, packing, personal, quality, repeats, similarity, tokens
from fathom.session import run_folder


def corpus(spark: SparkSession, base: str, name: str = "documents") -> DataFrame:
    """A corpus table."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document, whether it fails the base rules, and whether the cascade keeps it."""
    return quality.apply_rules(corpus(spark, base)).drop("rejected_by")


def repeated_word_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without passages of 35 words that occur again anywhere."""
    cut = repeats.remove_repeats(corpus(spark, base), repeats.WORDS, keep_first=False)
    return cut.select("doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without 50-byte strings that an earlier document has."""
    cut = repeats.remove_repeats(corpus(spark, base), repeats.BYTES, keep_first=True)
    return cut.select("doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    places, _ = packing.pack_documents(corpus(spark, base), tokenizer_file("byte_bpe_50k.json"), with_ids=False)
    return places


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as token files and read every document back."""
    folder = run_folder(spark, "token-files")
    tokens.write_token_files(corpus(spark, base), folder, tokenizer_file("word_bpe_49k.json"))
    return tokens.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-equal documents (80 % of five-word shingles) that each document belongs to."""
    return similarity.near_duplicates(corpus(spark, base))


def site_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that are boilerplate on its source."""
    return lines.drop_boilerplate(corpus(spark, base))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain benchmark items, also with other numbers, names or units."""
    return decontaminate.find_leaks(corpus(spark, base), corpus(spark, base, "benchmark"))


def text_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = corpus(spark, base)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    net = language.fit(docs.where(~held_out))
    found = language.predict(docs, net or language.new_network([language.UNKNOWN]))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: how much of each kind the patterns find, and all spans with the tagger's."""
    docs = corpus(spark, base)
    net = personal.fit(personal.by_patterns(personal.sample_texts(docs)))
    found = personal.find(docs, net).withColumn("usual", F.filter("spans", lambda s: s["by_pattern"]))
    counts = [F.size(F.expr(f"filter(usual, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal.listed(F.col("usual")), 256).alias("base_sha256"), personal.listed(F.col("spans")).alias("spans"))
