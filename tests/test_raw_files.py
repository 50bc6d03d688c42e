"""Raw JSON and CSV files: odd values come back unchanged, unusable rows are set aside. All rows are made up."""

from __future__ import annotations

from fathom.plans import raw_files
from fathom.sinks.files import read_csv_strings, write_csv

ODD_TEXTS = [None, "", " ", " a ", 'a"b', '"', '""', ",", "a\nb", "a\r\nb", "\r", "\n", "\\", '\\"', "x\\", "#c", "é", " ", ' "q" ', "\t", "null", '"\n"', ',"\\']


def test_csv_values_come_back_unchanged(spark, tmp_path):
    rows = [(t, str(k), t) for k, t in enumerate(ODD_TEXTS)]
    write_csv(spark.createDataFrame(rows, "first string, id string, last string").repartition(3), str(tmp_path / "csv"))
    got = read_csv_strings(spark, str(tmp_path / "csv")).collect()
    assert sorted(map(tuple, got), key=lambda r: int(r[1])) == rows


def test_click_counts(spark):
    texts = {"5": 5, " 12 ": 12, "007": 7, "2147483647": 2147483647, "0" * 40 + "3": 3, "0": None, "000": None, "2147483648": None, "-1": None, "+1": None,
             "1.0": None, "5\n": None, "": None, None: None, "٣": None, "9" * 30: None, "1 2": None}
    df = spark.createDataFrame([(t,) for t in texts], "n string")
    assert [r[0] for r in df.select(raw_files.click_count(df.n)).collect()] == list(texts.values())


def test_traffic_and_quarantine(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("\n".join([
        '{"curr_title": "A", "prev_title": "B", "n": "3"}', '{"curr_title": "A", "prev_title": "B", "n": " 4 "}', '{"curr_title": "A", "prev_title": "other-search", "n": "10"}',
        '{"curr_title": "B", "n": "2"}', '{"prev_title": "C", "n": "1"}', '{"curr_title": "A", "prev_title": "A", "n": "1"}']) + "\n")
    (tmp_path / "in" / "b.json").write_text('{"curr_title": "A", "prev_title": "B", "n": "many"}\n{"curr_title": "A", "prev_ti\n{"curr_title": "D", "n": null}\n')
    got = raw_files.page_traffic(spark, str(tmp_path / "in"), str(tmp_path / "bad"))
    assert {tuple(r) for r in got.collect()} == {("A", 18, 10, 3, 1), ("B", 2, 0, 0, 7), ("C", 0, 0, 0, 1)}
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert sorted((r.reason, r.n or r._corrupt_record or "") for r in bad) == [("no click count", ""), ("no click count", "many"), ("unreadable line", '{"curr_title": "A", "prev_ti')]
    assert all(r.file.endswith("b.json") for r in bad)


def test_approval_rates(spark):
    rows = [(1, "X", "approved"), (1, "X", "approved"), (2, "X", " DENIED "), (3, "X", None), (4, None, "pending"), (5, "x", "Approved"), (6, "", "denied")]
    got = raw_files.approval_rates(spark.createDataFrame(rows, "request_id long, drug_name string, status string")).collect()
    assert got[0] == ("X", 3, 1, 1, 0.5) and {tuple(r) for r in got[1:]} == {(None, 1, 0, 0, None), ("x", 1, 1, 0, 1.0), ("", 1, 0, 1, 0.0)}
