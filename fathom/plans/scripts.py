"""Legacy SQL migration: statement inventory of a script corpus, file digests, blobs and scorecards."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.functions.binary import content_digest, data_uri, detect_mime
from fathom.functions.strings import format_percent
from fathom.functions.time import utc_date
from fathom.functions.udfs import extract_file_metadata
from fathom.operators.stats import attach_scalars
from fathom.session import cut_lineage, run_folder
from fathom.sinks.tables import audited_write, write_blobs
from fathom.sources.tables import OPERATIONAL_TABLES, read_table

_W = "[A-Za-z0-9_]"


def _word(w: str) -> str:
    return f"(?<!{_W}){w}(?!{_W})"


#: Statement tags, first match wins: (regex, statement type, migration strategy).  Words match
#: ignoring case, bounded by characters outside [A-Za-z0-9_].
STATEMENT_TAGS = (
    (f"(?is){_word('SELECT')}.*{_word('INTO')}", "SELECT INTO", "CTAS"),
    (f"(?is){_word('UPDATE')}.*{_word('FROM')}", "UPDATE FROM", "MERGE INTO"),
    (f"(?is){_word('CREATE')}.*{_word('(PROC|PROCEDURE)')}", "CREATE PROCEDURE", "Notebook"),
    (f"(?is)^\\s*{_word('DECLARE')}", "DECLARE", "SET var.<variable> = "),
)


def split_statements(scripts: DataFrame) -> DataFrame:
    """One row per statement: split on LF-GO-LF batches, then on ';'; pieces of 3 characters or fewer dropped.

    Batches are stripped of surrounding white space, statements are kept as written.  The split runs
    inside each row with array functions, so no shuffle is needed.
    """
    batches = F.split(F.col("content"), "\nGO\n")
    stripped = F.transform(batches, lambda b: F.regexp_replace(b, r"^\s+|\s+$", ""))
    parts = F.flatten(F.transform(stripped, lambda b: F.split(b, ";")))
    kept = F.filter(parts, lambda p: F.length(p) > 3)
    return scripts.select("path", F.posexplode(kept).alias("pos", "statement")).select(
        "path", (F.col("pos") + 1).cast("int").alias("position"), "statement"
    )


def tag_statements(statements: DataFrame) -> DataFrame:
    """Statement type and migration strategy from the first matching tag ('' when none)."""
    kind = strategy = None
    for rx, k, s in STATEMENT_TAGS:
        hit = F.col("statement").rlike(rx)
        kind = (F.when if kind is None else kind.when)(hit, F.lit(k))
        strategy = (F.when if strategy is None else strategy.when)(hit, F.lit(s))
    return statements.withColumn("statement_type", kind.otherwise(F.lit(""))).withColumn(
        "strategy", strategy.otherwise(F.lit(""))
    )


_NO_WORD = r"[A-Za-z0-9_@#]"
_COMMENT = re.compile(r"--[^\n]*|/\*.*?(?:\*/|\Z)", re.S)
_NAMED = re.compile(rf"(?<!{_NO_WORD})(delete\s+from|into|update|merge|table|delete|from|join|using)(?!{_NO_WORD})(?=\s+([^\s,;()]+)(?:\s+(?:as\s+)?([^\s,;()]+))?)", re.I | re.A)
_READS = ("from", "join", "using")


def _plain(name: str) -> str:
    return name.translate({ord("["): None, ord("]"): None}).lower()


def tables_used(script: str) -> list[dict]:
    """How often a script reads and writes each table that it names with its schema (``dbo.orders``).

    ``UPDATE`` with an alias writes the table that carries the alias further on.
    """
    found = [(" ".join(m[1].lower().split()), m[2], m[3]) for m in _NAMED.finditer(_COMMENT.sub(" ", script))]
    uses: dict[str, Counter] = defaultdict(Counter)
    waiting: Counter = Counter()  # aliases that were updated and whose table has not come yet
    for keyword, name, behind in found:
        if "." in name:
            uses[_plain(name)]["reads" if keyword in _READS else "writes"] += 1
            if behind and keyword in ("from", "join", "delete from"):
                uses[_plain(name)]["writes"] += waiting.pop(_plain(behind), 0)
        elif keyword == "update":
            waiting[_plain(name)] += 1
    return [{"table_name": name, "reads": n["reads"], "writes": n["writes"]} for name, n in uses.items()]


#: What :func:`tables_used` says of a table.
USAGE = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("reads", T.LongType()), T.StructField("writes", T.LongType())])


def table_usage(files: DataFrame, report: str) -> DataFrame:
    """The tables that each script file reads and writes; files that can't be read as text are listed in the new folder ``report``."""
    found = cut_lineage(extract_file_metadata(files, lambda _, content: tables_used(content.decode()), USAGE))
    found.where("error IS NOT NULL").select("path", "error").write.parquet(report)
    return found.where("error IS NULL").drop("error")


def script_table_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per script and table: how often the script reads and writes it, to see what a table's migration touches."""
    files = read_table(spark, base, "sql_scripts").select("path", F.col("content").cast("binary").alias("content"))
    return table_usage(files, f"{run_folder(spark, 'script_tables')}/unreadable")


def status_of() -> F.Column:
    """Conversion status: good, likely good, parser work, custom function or unknown."""
    e = F.col("error_class")
    return (
        F.when(e.isNull(), F.lit("1. good"))
        .when(F.col("strategy") == "ignore", F.lit("1. good"))
        .when(e == "TABLE_OR_VIEW_NOT_FOUND", F.lit("2. likely good"))
        .when(e.isin("ParseException", "PARSE_SYNTAX_ERROR"), F.lit("3. optimize parser for target"))
        .when(e == "UNRESOLVED_ROUTINE", F.lit("4. custom function"))
        .otherwise(F.lit("unknown"))
    )


def share_of_total(df: DataFrame, by: str) -> DataFrame:
    """Count per value and its percentage of all rows, as report text."""
    per = df.groupBy(by).agg(F.count(F.lit(1)).alias("cnt"))
    total = df.agg(F.count(F.lit(1)).alias("__all"))
    return attach_scalars(per, total).select(
        by, "cnt", format_percent(F.lit(100.0) * F.col("cnt") / F.col("__all")).alias("pct")
    )


def _scripts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sql_scripts")


def _results(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "conversion_results")


def script_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Statements of every script with their migration tag."""
    return tag_statements(split_statements(_scripts(spark, base)))


def script_digests(spark: SparkSession, base: str) -> DataFrame:
    """MD5 of every script, its content name and the number of scripts sharing it."""
    d = _scripts(spark, base).select("path", content_digest(F.col("content")).alias("digest"))
    copies = d.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    return d.join(copies, "digest").select("path", "digest", F.concat("digest", F.lit(".sql")).alias("content_name"), "copies")


def script_data_uris(spark: SparkSession, base: str) -> DataFrame:
    """Each script as a base64 data URI."""
    return _scripts(spark, base).select("path", data_uri(F.col("content")).alias("uri"))


def detect_file_types(spark: SparkSession, base: str) -> DataFrame:
    """File type of each script from leading bytes, else extension."""
    s = _scripts(spark, base)
    mime, by_sig = detect_mime(F.col("content"), F.col("path"))
    return s.select("path", mime.alias("mime"), by_sig.alias("by_signature"))


def script_blobs(spark: SparkSession, base: str) -> DataFrame:
    """Store scripts as binary values in one uncompressed table and read it back."""
    path = f"{run_folder(spark, 'script_blobs')}/blobs"
    blobs = _scripts(spark, base).select("path", "content", F.octet_length("content").cast("bigint").alias("length"))
    write_blobs(blobs, path)
    return spark.read.parquet(path)


def conversion_status_share(spark: SparkSession, base: str) -> DataFrame:
    """Count and percentage share per conversion status."""
    return share_of_total(_results(spark, base).withColumn("status", status_of()), "status")


def conversion_counts(spark: SparkSession, base: str) -> DataFrame:
    """Converted statements by type, strategy and error class."""
    return _results(spark, base).groupBy("statement_type", "strategy", "error_class").agg(
        F.count(F.lit(1)).alias("statements")
    )


def conversion_daily_files(spark: SparkSession, base: str) -> DataFrame:
    """Per conversion day: statements, files, file and type pairs, failures."""
    r = _results(spark, base)
    return r.groupBy(utc_date("insert_dt").alias("insert_date")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_distinct("file_path").alias("files"),
        F.count_distinct("file_path", "statement_type").alias("file_types"),
        F.count("error_class").alias("failed"),
    )


#: Caller tags recorded by :func:`audited_results_write`.
RESULT_WRITE_TAGS = {"source": "conversion_results", "run": "1"}


def audited_results_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the conversion results and return the write log."""
    root = run_folder(spark, "audited_write")
    return audited_write(spark, _results(spark, base), f"{root}/results", f"{root}/write_log", RESULT_WRITE_TAGS)


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """One labelled row count per operational table."""
    parts = [read_table(spark, base, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in OPERATIONAL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def readiness(scripts: DataFrame, results: DataFrame) -> DataFrame:
    """Per script path: statements, conversion results, the errors that block it, and its state."""
    statements = split_statements(scripts).groupBy("path").agg(F.count(F.lit(1)).alias("statements"))
    known = scripts.select("path").distinct().join(statements, "path", "left").withColumn("known", F.lit(True))
    good = status_of() == "1. good"
    converted = results.groupBy(F.col("file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("results"),
        F.count(F.when(good, F.lit(1))).alias("good"),
        F.sort_array(F.collect_set(F.when(~good, F.col("error_class")))).alias("blocking_errors"),
        F.max("insert_dt").alias("last_converted"),
    )
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    joined = known.join(converted, "path", "full").where("path IS NOT NULL")
    state = (F.when(F.col("known").isNull(), "no script").when(F.col("results").isNull(), "not begun")
             .when(F.col("good") == F.col("results"), "ready").otherwise("blocked"))
    return joined.select("path", count("statements"), count("results"), count("good"),
                         F.coalesce("blocking_errors", F.array().cast("array<string>")).alias("blocking_errors"), "last_converted", state.alias("state"))


def migration_readiness(spark: SparkSession, base: str) -> DataFrame:
    """Whether each script's conversion is complete, blocked or not begun, and by which errors."""
    return readiness(read_table(spark, base, "sql_scripts"), read_table(spark, base, "conversion_results"))


JOBS = (
    "script_table_usage",
    "migration_readiness",
    "script_inventory",
    "script_digests",
    "script_data_uris",
    "detect_file_types",
    "script_blobs",
    "conversion_status_share",
    "conversion_counts",
    "conversion_daily_files",
    "audited_results_write",
    "table_row_counts",
)
