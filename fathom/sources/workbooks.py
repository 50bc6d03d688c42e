"""A folder of spreadsheet workbooks (.xlsx) read as one table of (path, sheet, cell, value).

Files are listed by Spark; each workbook is unzipped and its sheet XML read inside an Arrow batch
on the executors, resolving shared strings.  Values only: formulas and styles are ignored.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("cell", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _cells(path: str, content: bytes, sheet_filter: str | None) -> list[tuple]:
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        for sh in book.find("m:sheets", _NS):
            name = sh.get("name")
            if sheet_filter is not None and name != sheet_filter:
                continue
            target = targets[sh.get(_REL)].lstrip("/")
            target = target if target.startswith("xl/") else f"xl/{target}"
            for c in ET.fromstring(z.read(target)).iter(f"{{{_NS['m']}}}c"):
                ref = c.get("r")
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    value = v.text if v is not None else None
                m = re.match(r"([A-Z]+)([0-9]+)", ref or "")
                out.append((path, name, ref, int(m.group(2)) if m else None, m.group(1) if m else None, value, None))
    return out


def read_workbooks(spark: SparkSession, root: str, sheet: str | None = None, glob: str = "*.xlsx") -> DataFrame:
    """Every cell value of every workbook under ``root``; unreadable files give one row with an error."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(root)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rows.extend(_cells(path, bytes(content), sheet))
                except Exception as err:
                    rows.append((path, None, None, None, None, None, f"{type(err).__name__}: {err}"))
            if rows:
                yield pd.DataFrame(rows, columns=[f.name for f in CELLS_SCHEMA.fields])

    return files.select("path", "content").mapInPandas(parse, CELLS_SCHEMA)
