"""Catalogue of the named jobs, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fathom.plans import audit, clusters, geo, imaging, reports, scripts, streams, synthetic, upkeep, users

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every named job, by name."""
    table: dict[str, Job] = {}
    for module in (clusters, audit, users, reports, scripts, geo, synthetic, imaging, streams, upkeep):
        for name in getattr(module, "JOBS", ()):
            table[name] = getattr(module, name)
    return table
