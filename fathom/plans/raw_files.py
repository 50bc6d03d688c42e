"""Jobs over folders of raw files as other systems leave them: clicks as JSON lines, requests as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.sinks.files import read_csv_strings
from fathom.sources.files import read_json

CLICKS = "curr_title string, prev_title string, n string, type string, prev_id bigint, curr_id bigint"
#: How titles of sources outside the site begin.
OUTSIDE = "other-"
MOST_CLICKS = 2**31 - 1


def click_count(text: Column) -> Column:
    """A number of clicks from 1 to 2147483647 written in digits, outer spaces aside; NULL for anything else."""
    digits = F.regexp_replace(F.trim(text), r"^0+(?=[0-9])", "")
    number = F.when(digits.rlike(r"^[0-9]{1,10}\z"), digits.cast("long"))
    return F.when(number.between(1, MOST_CLICKS), number)


def read_clicks(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Referral rows of a clickstream folder with their ``clicks``.

    Lines that are no JSON object of the expected kind, and rows without a usable count, are written to the new folder
    ``quarantine`` with the reason and their file; they count for nothing.
    """
    lines = read_json(spark, folder, f"{CLICKS}, _corrupt_record string").withColumn("clicks", click_count(F.col("n")))
    lines = lines.withColumn("file", F.col("_metadata.file_path"))
    reason = F.when(F.col("_corrupt_record").isNotNull(), "unreadable line").when(F.col("clicks").isNull(), "no click count")
    judged = lines.withColumn("reason", reason)
    judged.where("reason IS NOT NULL").drop("clicks").write.parquet(quarantine)
    return judged.where("reason IS NULL").select("curr_title", "prev_title", "clicks")


def traffic(clicks: DataFrame) -> DataFrame:
    """Per page: clicks received, those from outside, different referrers, and clicks passed on.

    Clicks are first summed for each pair of pages, so a page with very many referrers is counted by many tasks.
    """
    pairs = clicks.groupBy("curr_title", "prev_title").agg(F.sum("clicks").alias("clicks"))
    outside = F.coalesce(F.startswith("prev_title", F.lit(OUTSIDE)), F.lit(False))
    nothing = F.lit(0).cast("long")
    received = F.struct(F.col("curr_title").alias("title"), F.col("clicks").alias("clicks_in"), F.when(outside, F.col("clicks")).otherwise(nothing).alias("outside_clicks"),
                        F.col("prev_title").isNotNull().cast("long").alias("referrers"), nothing.alias("clicks_out"))
    passed = F.struct(F.when(~outside, F.col("prev_title")).alias("title"), nothing.alias("clicks_in"), nothing.alias("outside_clicks"),
                      nothing.alias("referrers"), F.col("clicks").alias("clicks_out"))
    ends = pairs.select(F.inline(F.array(received, passed))).where("title IS NOT NULL")
    return ends.groupBy("title").agg(*[F.sum(c).alias(c) for c in ("clicks_in", "outside_clicks", "referrers", "clicks_out")])


def page_traffic(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """The clicks that each page receives, receives from outside and passes on, from raw clickstream files."""
    return traffic(read_clicks(spark, folder, quarantine))


def approval_rates(requests: DataFrame) -> DataFrame:
    """Per drug: requests, how many were approved and denied, and the approved share of these; most requested first."""
    decided = lambda status: F.count_if(F.lower(F.trim("status")) == status)
    counts = requests.select("request_id", "drug_name", "status").dropDuplicates(["request_id"]).groupBy("drug_name").agg(
        F.count("*").alias("requests"), decided("approved").alias("approved"), decided("denied").alias("denied"))
    share = F.try_divide(F.col("approved"), F.col("approved") + F.col("denied"))
    return counts.withColumn("approval_share", share).orderBy(F.desc("requests"))


def drug_approval_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Approval rates per drug from raw CSV files, whose values are taken exactly as they stand there."""
    return approval_rates(read_csv_strings(spark, folder))
