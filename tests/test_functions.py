"""Column helpers on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fathom.functions.strings import (
    default_blank,
    digits_only,
    fallback_code,
    format_elapsed,
    format_percent,
    mask_postal,
    split_fields,
)
from fathom.functions.time import local_wallclock, parse_event_time, utc_date, utc_offset_minutes


def test_fallback_code(spark):
    rows = [
        ("RUNNING", {"reason": "code=X"}, "RUNNING"),
        (None, {"reason": "code=INACTIVITY, type=SUCCESS"}, "INACTIVITY"),
        (None, {"reason": "code=A, inner code=B_2, x"}, "B_2"),
        (None, {"reason": "no code here"}, None),
        (None, {"reason": "code=, type=X"}, None),
        (None, {"user": "someone"}, None),
        (None, None, None),
        (None, {"reason": "code=lower_case9 more"}, "lower_case9"),
    ]
    df = spark.createDataFrame(rows, "type string, details map<string,string>, expected string")
    got = df.select(fallback_code(F.col("type"), F.col("details")).alias("t"), "expected").collect()
    assert [r.t for r in got] == [r.expected for r in got]


def test_format_elapsed(spark):
    df = spark.createDataFrame([(0,), (65,), (3600,), (90001,), (3599999,)], "s bigint")
    assert [r.e for r in df.select(format_elapsed("s").alias("e")).collect()] == [
        "0:00:00", "0:01:05", "1:00:00", "25:00:01", "999:59:59"
    ]


def test_format_percent(spark):
    df = spark.createDataFrame([(12.5,), (3.0,), (0.0,), (12.25,), (12.35,), (99.96,), (1234.5,)], "x double")
    got = [r.t for r in df.select(format_percent("x").alias("t")).collect()]
    assert got[:3] == ["12.5", "3", "0"]
    assert got[3] == "12.2"  # half-even
    assert got[5] == "100"
    assert got[6] == "1234.5"  # no grouping separator


def test_cleansing_helpers(spark):
    df = spark.createDataFrame([(None, "a-1 2"), ("   ", "N/A"), ("", None), (" x ", "12345+6789")], "s string, z string")
    out = df.select(default_blank("s").alias("s"), digits_only("z").alias("z")).collect()
    assert [r.s for r in out] == ["Unknown", "Unknown", "Unknown", " x "]
    assert [r.z for r in out] == ["12", "Unknown", "Unknown", "123456789"]


def test_mask_postal(spark):
    df = spark.createDataFrame([("03601",), ("036011234",), ("12345",), ("Unknown",), (None,)], "z string")
    assert [r.m for r in df.select(mask_postal("z").alias("m")).collect()] == ["036XX", "036XX", "12345", "Unknown", None]


def test_split_fields_missing_parts(spark):
    df = spark.createDataFrame([("EMEA.FRA.SP.Old Town",), ("EMEA.FRA",), (None,)], "loc string")
    rows = df.select(*split_fields(F.col("loc"), "[. ]", ["r", "c", "s", "o"])).collect()
    assert tuple(rows[0]) == ("EMEA", "FRA", "SP", "Old")
    assert tuple(rows[1]) == ("EMEA", "FRA", None, None)
    assert tuple(rows[2]) == (None, None, None, None)


def test_parse_event_time(spark):
    df = spark.createDataFrame(
        [("2026-03-01T00:05:06Z",), ("2026-03-01T12:05:06Z",), ("2026-03-01 15:05:06",), ("2026-03-01T15:05:06.250Z",), ("garbage",), (None,)],
        "t string",
    )
    got = [r.ts for r in df.select(parse_event_time("t").alias("ts")).collect()]
    utc = dt.timezone.utc
    assert got[0].replace(tzinfo=utc) == dt.datetime(2026, 3, 1, 0, 5, 6, tzinfo=utc)
    assert got[1].hour == 12 and got[2].hour == 15
    assert got[3].microsecond == 250000
    assert got[4] is None and got[5] is None


def test_time_zone_helpers_ignore_session_zone(spark):
    before = dt.datetime(2026, 3, 8, 6, 59, tzinfo=dt.timezone.utc)
    after = dt.datetime(2026, 3, 8, 7, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(before,), (after,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        rows = df.select(
            utc_date("ts").alias("d"), utc_offset_minutes("ts", "America/New_York").alias("o"),
            local_wallclock("ts", "America/New_York").alias("w"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.d for r in rows] == [dt.date(2026, 3, 8)] * 2
    assert [r.o for r in rows] == [-300, -240]
    assert rows[0].w == dt.datetime(2026, 3, 8, 1, 59) and rows[1].w == dt.datetime(2026, 3, 8, 3, 0)


def test_identifier_and_binary_helpers(spark):
    import base64
    import hashlib

    from fathom.functions.binary import content_digest, data_uri, detect_mime
    from fathom.functions.strings import leading_key, valid_identifier

    df = spark.createDataFrame([("1234567890", "a.sql"), (" 123456789", "b.TXT"), ("78787878901", "c.bin"), (None, None)], "s string, p string")
    got = df.select(valid_identifier("s", 10).alias("v"), valid_identifier("s", 10, "12").alias("w"), leading_key("s", 3).alias("k")).collect()
    assert [r.v for r in got] == [True, False, False, False] and [r.w for r in got] == [True, False, False, False]
    assert got[0].k == "123"
    text = "SELECT 1;\r\nGO\n"
    row = spark.createDataFrame([(text, "x.sql")], "c string, p string").select(
        content_digest(F.col("c")).alias("d"), data_uri(F.col("c")).alias("u")
    ).first()
    assert row.d == hashlib.md5(text.encode()).hexdigest()
    assert row.u == "data:text/plain;base64," + base64.b64encode(text.encode()).decode()
    png = spark.createDataFrame([(b"\x89PNG\r\n\x1a\n", "x.sql"), (b"SELECT", "y.TXT"), (b"xx", "z.bin")], "c binary, p string")
    mime, by_sig = detect_mime(F.col("c"), F.col("p"))
    out = [(r.m, r.b) for r in png.select(mime.alias("m"), by_sig.alias("b")).collect()]
    assert out == [("image/png", True), ("text/plain", False), ("application/octet-stream", False)]
