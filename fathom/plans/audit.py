"""Cloud audit-log analytics: flatten delivered envelopes, reconcile, profile and rank callers.

``trail_files`` holds one row per delivered file with its ``Records`` array.  The flat audit table
has one row per record, with the parsed event time, its UTC date and the source file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fathom.functions.strings import format_percent
from fathom.functions.time import parse_event_time, utc_date
from fathom.operators import stats
from fathom.session import cut_lineage, run_folder
from fathom.sources.tables import AUDIT_RECORD, read_table
from fathom.streaming.ingest import force_load, ingest_continuous, ingest_historical, ingest_incremental, load_once

RECORD_FIELDS = (
    "additionalEventData", "apiVersion", "awsRegion", "errorCode", "errorMessage", "eventID", "eventName",
    "eventSource", "eventTime", "eventType", "eventVersion", "readOnly", "recipientAccountId", "requestID",
    "requestParameters", "resources", "responseElements", "sharedEventID", "sourceIPAddress",
    "serviceEventDetails", "userAgent", "userIdentity", "vpcEndpointId",
)


# --------------------------------------------------------------------------- DataFrame operators


def flatten_records(files: DataFrame, source_col: str = "path", fields: Sequence[str] | None = None) -> DataFrame:
    """One row per element of ``Records`` (empty arrays vanish), fields lifted, lineage added.

    With ``fields`` (dotted paths such as ``userIdentity.arn``) only those record fields are read:
    each is taken as an array straight from the file column, which lets the parquet scan prune
    every other nested field, and the arrays are zipped back into one row per record.
    """
    if fields is None:
        exploded = files.select(F.col(source_col).alias("source_file"), F.explode("Records").alias("r"))
        lifted = exploded.select("r.*", "source_file")
    else:
        leaves = list(dict.fromkeys([*fields, "eventTime"]))
        arrays = [F.col(f"Records.{leaf}").alias(f"f{i}") for i, leaf in enumerate(leaves)]
        exploded = files.select(F.col(source_col).alias("source_file"), F.explode(F.arrays_zip(*arrays)).alias("r"))
        tops: dict[str, object] = {}
        for i, leaf in enumerate(leaves):
            top, _, rest = leaf.partition(".")
            if rest:
                tops.setdefault(top, {})[rest] = F.col(f"r.f{i}")
            else:
                tops[top] = F.col(f"r.f{i}")
        lifted = exploded.select(
            *[(F.struct(*[c.alias(k) for k, c in v.items()]) if isinstance(v, dict) else v).alias(t) for t, v in tops.items()],
            "source_file",
        )
    return lifted.withColumn("event_ts", parse_event_time(F.col("eventTime"))).withColumn("event_date", utc_date("event_ts"))


def path_segments(path_col: str = "path") -> dict[str, F.Column]:
    """Account, region, file name and file date from ``.../logs/<account>/<region>/<y>/<m>/<d>/<name>``."""
    parts = F.split(F.col(path_col), "/")
    # array_position is 1-based, so the segment right after 'logs' sits at 0-based index `at`.
    at = F.array_position(parts, "logs")

    def seg(offset: int) -> F.Column:
        return F.when(at > 0, F.get(parts, (at + offset).cast("int")))

    file_date = F.try_to_date(F.concat_ws("-", seg(2), seg(3), seg(4)), "yyyy-MM-dd")
    return {
        "account": seg(0),
        "region": seg(1),
        "file_date": file_date,
        "file_name": F.element_at(parts, -1),
    }


def file_inventory(files: DataFrame) -> DataFrame:
    """File catalogue with path segments and delivery lag; never touches the records."""
    seg = path_segments()
    end_of_day_micros = (F.unix_date(seg["file_date"]).cast("bigint") + 1) * F.lit(86_400_000_000)
    lag = ((F.unix_micros("modification_time") - end_of_day_micros) / F.lit(3_600_000_000)).cast("bigint")
    return files.select(
        "path",
        seg["account"].alias("account"),
        seg["region"].alias("region"),
        seg["file_date"].alias("file_date"),
        seg["file_name"].alias("file_name"),
        "length",
        "modification_time",
        lag.alias("lag_hours"),
    )


def reconcile(loaded: DataFrame, files: DataFrame) -> DataFrame:
    """Per file on disk: records it holds, rows loaded from it, and whether it reached the table."""
    per_file = loaded.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_rows"))
    disk = files.select("path", record_count().cast("bigint").alias("records"))
    out = disk.join(per_file, disk["path"] == per_file["source_file"], "left")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    return out.select("path", "records", loaded_rows.alias("loaded_rows"), (loaded_rows > 0).alias("in_table"))


def load_totals(loaded: DataFrame) -> DataFrame:
    """Total rows and distinct source files of a loaded audit table."""
    return loaded.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("source_files"))


def duplicate_event_ids(records: DataFrame) -> DataFrame:
    """Event ids seen in two or more records, plus the NULL id if any record lacks one."""
    per_id = records.groupBy("eventID").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("source_file").alias("files")
    )
    return per_id.filter((F.col("occurrences") >= 2) | F.col("eventID").isNull())


def error_share(records: DataFrame) -> DataFrame:
    """Per event source: calls, failed calls and the failure percentage as number and text."""
    out = records.groupBy("eventSource").agg(
        F.count(F.lit(1)).alias("calls"), F.count("errorCode").alias("errors")
    )
    out = out.withColumn("error_pct", F.lit(100.0) * F.col("errors") / F.col("calls"))
    return out.withColumn("error_pct_text", format_percent(F.col("error_pct")))


def top_callers_of(records: DataFrame, k: int = 10) -> DataFrame:
    """The k identities with most calls (ties by arn), ranked, with their failed calls."""
    per_arn = records.filter(F.col("userIdentity.arn").isNotNull()).groupBy(
        F.col("userIdentity.arn").alias("arn")
    ).agg(F.count(F.lit(1)).alias("calls"), F.count("errorCode").alias("errors"))
    top = per_arn.orderBy(F.col("calls").desc(), F.col("arn").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("calls").desc(), F.col("arn").asc())))
    return ranked.select(F.col("rank").cast("int"), "arn", "calls", "errors")


def assumed_role_edges(records: DataFrame) -> DataFrame:
    """Caller-to-role edges of AssumeRole calls, NULL ends and self edges removed."""
    edges = records.filter(F.col("eventName") == "AssumeRole").select(
        F.col("userIdentity.arn").alias("a"), F.try_element_at("requestParameters", F.lit("roleArn")).alias("b")
    )
    return edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))


def adjacency(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """Undirected distinct neighbours (sorted) and degree of every node touching an edge."""
    both = edges.select(F.col(src).alias("node"), F.col(dst).alias("other")).unionByName(
        edges.select(F.col(dst).alias("node"), F.col(src).alias("other"))
    ).distinct()
    return both.groupBy("node").agg(F.sort_array(F.collect_list("other")).alias("neighbours")).withColumn(
        "degree", F.size("neighbours").cast("int")
    )


def cumulative_daily_calls(records: DataFrame) -> DataFrame:
    """Daily calls per account and their running total across days (days without calls absent)."""
    daily = records.filter(F.col("event_ts").isNotNull()).groupBy("recipientAccountId", "event_date").agg(
        F.count(F.lit(1)).alias("calls")
    )
    sums = stats.running_sums(daily, ["recipientAccountId"], ["event_date"], ["calls"])
    return sums.withColumn("cumulative_calls", F.col("calls_running").cast("bigint")).drop("calls_running")


def new_addresses(calls: DataFrame) -> DataFrame:
    """Per identity and network address: when it first and last called from there, its calls, and how long it was known by then.

    ``calls`` has identity, address, event_ts, eventID and errorCode; rows without one of the first three are left out.
    Records of one event id are one call.  ``days_known`` counts whole days since the identity's first call from anywhere.
    """
    keys = ["identity", "address"]
    known = calls.dropna(subset=[*keys, "event_ts"])
    per_call = known.groupBy(*keys, "eventID").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.max(F.col("errorCode").isNotNull()).alias("failed"))
    seen = cut_lineage(per_call.groupBy(*keys).agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), F.count("eventID").alias("calls"),
        F.count_if(F.col("eventID").isNotNull() & F.col("failed")).alias("failed_calls")))
    start = seen.groupBy("identity").agg(F.min("first_seen").alias("start"))
    days = F.floor((F.unix_micros("first_seen") - F.unix_micros("start")) / 86_400_000_000).cast("int")
    return seen.join(start, "identity").select(*keys, "first_seen", "last_seen", "calls", "failed_calls", days.alias("days_known"))


def records_per_file(files: DataFrame) -> DataFrame:
    """Records per file (0 for empty files) with the file's region."""
    return files.select(
        path_segments()["region"].alias("region"), record_count().cast("double").alias("records")
    )


def name_counts(records: DataFrame) -> DataFrame:
    """Records per (eventName, readOnly) and their share of all records."""
    per = records.groupBy("eventName", "readOnly").agg(F.count(F.lit(1)).alias("records"))
    total = records.agg(F.count(F.lit(1)).alias("__all"))
    return stats.attach_scalars(per, total).select(
        "eventName", "readOnly", "records", (F.col("records") / F.col("__all")).alias("share")
    )


def file_has_error(files: DataFrame) -> F.Column:
    """True for files holding at least one record with an error code (reads only that field)."""
    return F.exists(F.col("Records.errorCode"), lambda e: e.isNotNull())


def record_count() -> F.Column:
    """Number of records of a file, read from one narrow field so the scan skips the others."""
    return F.size(F.col("Records.eventTime"))


# --------------------------------------------------------------------------- jobs over tables


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trail_files")


def audit_records(spark: SparkSession, base: str, fields: Sequence[str] | None = None) -> DataFrame:
    """The flat audit table: one row per delivered record (only ``fields`` when given)."""
    return flatten_records(_files(spark, base), fields=fields)


def audit_load_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Load the flat audit table, then compare it per file with the files on disk."""
    path = f"{run_folder(spark, 'audit_load')}/audit_log"
    audit_records(spark, base).write.mode("overwrite").parquet(path)
    return reconcile(spark.read.parquet(path), _files(spark, base))


def audit_load_totals(spark: SparkSession, base: str) -> DataFrame:
    """Load the flat audit table and report its total rows and distinct source files."""
    path = f"{run_folder(spark, 'audit_load_totals')}/audit_log"
    audit_records(spark, base).write.mode("overwrite").parquet(path)
    return load_totals(spark.read.parquet(path))


def audit_file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Delivered files with size, time, path segments and delivery lag."""
    return file_inventory(_files(spark, base))


def audit_duplicate_event_ids(spark: SparkSession, base: str) -> DataFrame:
    """Event ids delivered more than once, and records without an id."""
    return duplicate_event_ids(audit_records(spark, base, ["eventID"]))


def audit_error_share(spark: SparkSession, base: str) -> DataFrame:
    """Failure share per event source."""
    return error_share(audit_records(spark, base, ["eventSource", "errorCode"]))


def audit_error_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily calls, failed calls and failure percentage per event source (records with a parsed time)."""
    r = audit_records(spark, base, ["eventSource", "errorCode"]).filter(F.col("event_ts").isNotNull())
    out = r.groupBy("eventSource", "event_date").agg(F.count(F.lit(1)).alias("calls"), F.count("errorCode").alias("errors"))
    return out.withColumn("error_pct", F.lit(100.0) * F.col("errors") / F.col("calls"))


def audit_new_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Every address that an identity called from; all sessions of an assumed role are one identity."""
    issuer = "sessionContext.sessionIssuer.arn"
    r = audit_records(spark, base, [f"userIdentity.{issuer}", "userIdentity.arn", "sourceIPAddress", "eventID", "errorCode"])
    return new_addresses(r.select(F.coalesce(f"userIdentity.`{issuer}`", "userIdentity.arn").alias("identity"), F.col("sourceIPAddress").alias("address"), "event_ts", "eventID", "errorCode"))


def top_callers(spark: SparkSession, base: str) -> DataFrame:
    """The ten identities making the most calls."""
    return top_callers_of(audit_records(spark, base, ["userIdentity.arn", "errorCode"]))


def assume_role_graph(spark: SparkSession, base: str) -> DataFrame:
    """Identity-to-role graph of AssumeRole calls: neighbours and degree per node."""
    return adjacency(assumed_role_edges(audit_records(spark, base, ["eventName", "userIdentity.arn", "requestParameters"])))


def audit_cumulative_daily_calls(spark: SparkSession, base: str) -> DataFrame:
    """Daily calls per account with running totals."""
    return cumulative_daily_calls(audit_records(spark, base, ["recipientAccountId"]))


def event_name_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records by API name and read-only flag, with their share."""
    return name_counts(audit_records(spark, base, ["eventName", "readOnly"]))


def trail_file_size_histogram(spark: SparkSession, base: str) -> DataFrame:
    """20 equal-width bins of file sizes, files with errors counted apart."""
    files = _files(spark, base)
    return stats.histogram(spark, files, "length", 20, file_has_error(files))


def histogram_distribution(spark: SparkSession, base: str) -> DataFrame:
    """The file-size histogram as a piecewise-uniform distribution."""
    hist = trail_file_size_histogram(spark, base).select(
        "bin", "lower", "upper", (F.col("selected_count") + F.col("other_count")).alias("count")
    )
    return stats.histogram_distribution(hist)


def records_per_file_profile(spark: SparkSession, base: str) -> DataFrame:
    """Moments and the quantile ladder of records per file, per region."""
    return stats.distribution_profile(records_per_file(_files(spark, base)), ["region"], "records")


def approx_records_per_file_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based quantile ladder of records per file, per region."""
    return stats.approx_quantiles(records_per_file(_files(spark, base)), ["region"], "records")


def replicate_landing_files(spark: SparkSession, base: str, copies: int = 50) -> DataFrame:
    """Multiply the file catalogue into ``copies`` landing folders and read the copies back."""
    files = _files(spark, base)
    relative = F.regexp_extract("path", r"^[^/]*//[^/]*/(.*)$", 1)
    copied = files.select(
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
        relative.alias("__rel"),
        "modification_time",
        "length",
        record_count().cast("int").alias("records"),
    )
    copied = copied.withColumn("path", F.concat(F.lit("copy="), F.col("copy").cast("string"), F.lit("/"), "__rel"))
    out = f"{run_folder(spark, 'replicate')}/landing"
    copied.drop("__rel").write.partitionBy("copy").mode("overwrite").parquet(out)
    back = spark.read.parquet(out)
    return back.select(F.col("copy").cast("int"), "path", "modification_time", "length", "records")


JOBS = (
    "audit_load_reconciliation",
    "audit_load_totals",
    "audit_file_inventory",
    "audit_duplicate_event_ids",
    "audit_error_share",
    "audit_error_trend",
    "audit_new_addresses",
    "top_callers",
    "assume_role_graph",
    "audit_cumulative_daily_calls",
    "event_name_counts",
    "trail_file_size_histogram",
    "histogram_distribution",
    "records_per_file_profile",
    "approx_records_per_file_quantiles",
    "replicate_landing_files",
)


# --------------------------------------------------------------------------- landing loads

#: Schema of one landed audit file: a JSON envelope holding the record array.
ENVELOPE_SCHEMA = f"Records ARRAY<{AUDIT_RECORD}>"
#: Record fields kept by the landing loads.
LANDED_FIELDS = ("eventID", "eventName", "eventTime", "recipientAccountId", "errorCode")


def landed_records(rename: tuple[str, str] | None = None):
    """Transform for the landing loads: one row per record with ``source_file``.

    ``rename`` maps a landing location prefix back to the delivery prefix recorded as
    ``source_file`` (for example a mirrored folder back to the bucket URL).
    """
    def transform(raw: DataFrame) -> DataFrame:
        src = F.col("__source_file")
        if rename is not None:
            old, new = rename
            src = F.when(src.startswith(old), F.concat(F.lit(new), F.substring(src, len(old) + 1, 1 << 30))).otherwise(src)
        rows = raw.select(src.alias("source_file"), F.explode("Records").alias("r"))
        return rows.select(*[F.col(f"r.{f}").alias(f) for f in LANDED_FIELDS], "source_file")

    return transform


#: Name pattern of delivered audit files.
AUDIT_FILE_GLOB = "*.json.gz"


def load_audit_once(spark: SparkSession, root: str, target: str, checkpoint: str, rename: tuple[str, str] | None = None) -> None:
    """Load audit files landed anywhere below ``root`` and not loaded before (a rerun adds nothing)."""
    load_once(
        spark, root, ENVELOPE_SCHEMA, target, checkpoint, landed_records(rename), glob=AUDIT_FILE_GLOB, recursive=True
    ).awaitTermination()


def load_audit_history(spark: SparkSession, root: str, target: str, checkpoint: str, rename: tuple[str, str] | None = None) -> None:
    """First load of a target: every audit file landed below ``root`` so far."""
    ingest_historical(spark, root, ENVELOPE_SCHEMA, target, checkpoint, landed_records(rename), glob=AUDIT_FILE_GLOB, recursive=True)


def load_new_audit_files(spark: SparkSession, root: str, target: str, checkpoint: str, rename: tuple[str, str] | None = None) -> None:
    """Resume after the history load: only audit files that landed since the last run."""
    ingest_incremental(spark, root, ENVELOPE_SCHEMA, target, checkpoint, landed_records(rename), glob=AUDIT_FILE_GLOB, recursive=True)


def follow_audit_files(
    spark: SparkSession, root: str, target: str, checkpoint: str, progress: str, rename: tuple[str, str] | None = None, interval: str = "60 seconds", max_files: int = 1000
) -> StreamingQuery:
    """Keep loading audit files as they land below ``root``, with a row in ``progress`` for every batch; returns the running query."""
    return ingest_continuous(spark, root, ENVELOPE_SCHEMA, target, checkpoint, landed_records(rename), interval, max_files,
                             glob=AUDIT_FILE_GLOB, recursive=True, progress=progress)


def force_reload_audit(spark: SparkSession, root: str, target: str, rename: tuple[str, str] | None = None) -> None:
    """Reload every audit file landed below ``root`` into ``target``, appending duplicates on purpose."""
    force_load(spark, root, ENVELOPE_SCHEMA, target, landed_records(rename), glob=AUDIT_FILE_GLOB, recursive=True)
