"""Plain export lines take a short way through the parser and come out as by the tests of each field."""

from __future__ import annotations

from pyspark.sql import functions as F

from segmenta.sources import lines as L

# Invented lines: plain ones, and ones that only look so.
LINES = ["1\t2.5\t-3\t+4\t0\t0.0\t7\t8", "1\t2\t3\t4\t5\t6\t7", "1\t2\t3\t4\t5\t6\t7\t8\t", "1\t2\t3\t4\t5\t6\t7\t8\n",
         "1.5\t2\t3\t4\t5\t6\t7", "9" * 25 + "\t2\t3\t4\t5\t6\t7", "9" * 400 + "\t2\t3\t4\t5\t6\t7\t8", "1\t2\t\t4\t5\t6\t7\t8",
         "1\t2\t3.\t4\t5\t6\t7\t8", " 1\t.5\t1e3\t4\t5\t6\t7\t8\r", "5", "", "\t", "\u0661\t2\t3\t4\t5\t6\t7\t8", None]


def test_plain_lines_parse_as_by_field(spark, monkeypatch):
    rows = [(d, line) for d in (*L.FEED_WIDTHS, "other") for line in LINES]
    table = spark.createDataFrame(rows, "dataset string, line string")
    quick = L.parse_lines(table).collect()
    monkeypatch.setattr(L, "_PLAIN", r"^\b\B")
    monkeypatch.setattr(L, "_PLAIN_KEYED", r"^\b\B")
    assert quick == L.parse_lines(table).collect()
    assert sum(r["reason"] is None for r in quick) > 3


def test_plain_lines_skip_the_tests_of_each_field(spark, monkeypatch):
    monkeypatch.setattr(L, "trim_edges", lambda c: F.raise_error(F.lit("a field was tested")).cast("string"))
    table = spark.createDataFrame([("profile_core", LINES[0]), ("profile_keyed", LINES[1])], "dataset string, line string")
    assert [r["features"][0] for r in L.parse_lines(table).where("reason is null").collect()] == [1.0, 2.0]
