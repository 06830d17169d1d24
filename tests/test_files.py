"""CSV files without declared types."""

from __future__ import annotations

import posixpath

import pytest


def write(spark, folder, name, lines):
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(posixpath.join(folder, f"part={name}"))


def test_append_reads_only_days_of_its_rows(spark, scratch):
    import datetime as dt

    from millstone.sources.logs import append_new

    def rows(*events):
        return spark.createDataFrame([(None if day is None else dt.datetime(2026, 3, day, 12), name) for day, name in events], "at timestamp, name string")

    path, keys = scratch + "/log", ["at", "name"]
    first = rows((1, "a"), (2, "a"), (2, None), (None, "a"))
    assert append_new(first, path, keys, "at").count() == 4
    again = rows((2, "a"), (2, None), (2, "b"), (3, "a"), (None, "a"), (None, "b"))
    assert append_new(again, path, keys, "at").count() == 6
    log = spark.read.parquet(path)
    assert log.count() == log.distinct().count() == 7
    # A damaged file of another day, made for this test, is never opened.
    with open(f"{path}/log_day=2026-03-01/damaged.parquet", "w") as f:
        f.write("not a table")
    append_new(rows((3, "a"), (3, "b")), path, keys, "at")
    assert spark.read.parquet(path + "/log_day=2026-03-03").count() == 2
