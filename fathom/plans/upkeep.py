"""Jobs that keep stored tables up to date from run to run: the user dimension and the audit records."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.time import parse_event_time
from fathom.operators.stats import join_on_keys
from fathom.plans.users import TRACKED, merge_feed, unique_requests
from fathom.session import run_folder
from fathom.sinks.versions import VersionedTable
from fathom.sources.tables import read_table

#: Times of the two nightly runs.
CUT_OFFS = (datetime(2026, 4, 1, tzinfo=timezone.utc), datetime(2026, 5, 1, tzinfo=timezone.utc))

#: What every stored audit record must keep.
AUDIT_RULES = {
    "nn_event_id": "eventID IS NOT NULL",
    "nn_event_time": "eventTime IS NOT NULL",
    "ck_event_before_delivery": "event_ts <= modification_time",
}


def stage_users(users: DataFrame, updates: DataFrame, requests: DataFrame, cut_off: datetime) -> DataFrame:
    """The users as they stood at a time, with their requests up to then."""
    known = unique_requests(requests.where(F.col("created_at") <= F.lit(cut_off)))
    activity = known.groupBy(F.col("creator_user_id").alias("user_id")).agg(
        F.count("*").alias("requests"), F.count_if("is_real").alias("real_requests"), F.min("created_at").alias("first_touch"), F.max("created_at").alias("last_touch"))
    staged = merge_feed(users, updates, cut_off).join(activity, "user_id", "left")
    return staged.fillna(0, ["requests", "real_requests"])


def merge_users(table: VersionedTable, staged: DataFrame) -> int:
    """Merge staged users into the stored ones: new users come in, changed ones take the staged row, nobody leaves."""
    texts = [name for name, kind in staged.dtypes if kind == "string"]
    return table.merge(staged, ["user_id"], blank_is_null=texts)


def nightly_user_merge(spark: SparkSession, base: str) -> DataFrame:
    """Two nightly runs on one stored user table; returns it with what the second run did to each user."""
    users, updates, requests = (read_table(spark, base, name) for name in ("app_users", "user_updates", "user_requests"))
    first, last = (stage_users(users, updates, requests, cut_off) for cut_off in CUT_OFFS)
    table = VersionedTable.create(spark, f"{run_folder(spark, 'nightly_users')}/users", first.schema)
    before = merge_users(table, first)
    after = merge_users(table, last)
    if after == before:
        return table.read().withColumn("action", F.lit("unchanged"))
    return table.read().join(table.changes(after).select("user_id", "action"), "user_id", "left").fillna("unchanged", ["action"])


def delivered_records(files: DataFrame) -> DataFrame:
    """Every audit record with its file, the file's delivery time, and its own time as an instant."""
    return files.select("path", "modification_time", F.inline("Records")).withColumn("event_ts", parse_event_time(F.col("eventTime")))


def insert_audit_files(table: VersionedTable, files: DataFrame) -> DataFrame:
    """Insert the records of delivered files; a file with a record that breaks a rule is refused as a whole.

    Returns one row per file with its records, the rules that it breaks, and its records in the stored table.
    """
    refused = table.insert_guarded(delivered_records(files), "path", {name: F.expr(rule) for name, rule in AUDIT_RULES.items()})
    stored = table.read().groupBy("path").agg(F.count("*").alias("stored_records"))
    sizes = files.select("path", F.size("Records").cast("long").alias("records"))
    report = join_on_keys(join_on_keys(sizes, refused, ["path"]), stored, ["path"])
    return report.select("path", "records", F.coalesce("broken_rules", F.expr("CAST(array() AS array<string>)")).alias("broken_rules"),
                         F.coalesce("stored_records", F.lit(0)).alias("stored_records"))


def guarded_audit_inserts(spark: SparkSession, base: str) -> DataFrame:
    """Insert all delivered audit files into a new stored table that refuses files with faulty records."""
    files = read_table(spark, base, "trail_files")
    table = VersionedTable.create(spark, f"{run_folder(spark, 'guarded_audit')}/records", delivered_records(files).schema)
    return insert_audit_files(table, files)


JOBS = ("nightly_user_merge", "guarded_audit_inserts")
