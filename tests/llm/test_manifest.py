"""The manifest against a plain recursive tree, on small made-up rows with NULLs, ties and repeats."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from fathom.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf string, at string, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def root_of(digests, fanout=3):
    while len(digests) > 1:
        digests = [digest(*digests[i:i + fanout]) for i in range(0, len(digests), fanout)]
    return digests[0]


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: groups of 1, 3, 10 and 28, a group without a name, empty, missing and long text."""
    sizes = {"a": 1, "b": 3, "é": 10, "hot": 28, None: 2}
    out = [(100 * k + n, s, f"text {n}\nof {s}") for k, (s, size) in enumerate(sizes.items()) for n in range(size)]
    out += [(7001, "hot", None), (7002, "hot", ""), (7003, "hot", "x" * 200_000), (None, "hot", "no id"), (7004, "é", "same"), (7004, "é", "same"), (7004, "é", "other")]
    return [(*r, "x", "x", "x") for r in out]


def test_every_row_leads_to_the_root(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = manifest.verify(docs, manifest.build(docs, COLUMNS)).collect()
    groups = {s: [leaf_of(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))] for s in {r[1] for r in rows}}
    roots = {s: root_of(groups[s]) for s in groups}
    root = root_of([roots[s] for s in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted(r.leaf for r in got) == sorted(map(leaf_of, rows))
    assert all(r.root == r.folded_root == root and r.verified and r.subroot == roots[r.grp] for r in got)


def test_altered_and_missing_rows_are_found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    stored = manifest.build(docs, COLUMNS, fanout=4)
    copy = docs.where("doc_id IS NULL OR doc_id <> 301").withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    for r in manifest.verify(copy, stored).collect():
        changed = r.doc_id is not None and (r.doc_id == 301 or r.doc_id < 7000 and r.doc_id % 2 == 0)
        assert r.verified != changed and (r.folded_root is None) == (r.doc_id == 301)


def test_empty_table_and_single_row(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.verify(none, manifest.build(none, COLUMNS)).count() == 0
    one = spark.createDataFrame(rows[:1], SCHEMA)
    got = manifest.verify(one, manifest.build(one, COLUMNS)).first()
    assert got.leaf == got.subroot == got.root == got.folded_root == leaf_of(rows[0])
