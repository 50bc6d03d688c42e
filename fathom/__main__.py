"""Run one named job: ``python -m fathom JOB TABLE_FOLDER [--show N | --out PATH]``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fathom.plans.catalog import jobs


def main() -> None:
    table = jobs()
    parser = argparse.ArgumentParser(prog="fathom", description=__doc__)
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("base", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as parquet to this new folder instead of printing")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"fathom-{args.job}").getOrCreate()
    df = table[args.job](spark, args.base)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
