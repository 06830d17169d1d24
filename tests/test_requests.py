"""Scoring-request payload rules, scoring and responses on hand-written bodies."""

from __future__ import annotations

import json

DEFAULT = [[0.1 * i + j for j in range(7)] for i in range(5)]
ROW = [1, 2.5, 3e-1, 4, 5, 6, 7]

# Bodies made up for the test: valid payloads in both shapes, empty payloads, and broken ones.
CASES = {
    1: (json.dumps({"instances": [ROW, ROW]}), "instances", 2),
    2: (json.dumps({"dataframe_split": {"columns": list("abcdefg"), "data": [ROW]}}), "dataframe_split", 1),
    3: (json.dumps({"instances": [ROW], "dataframe_split": {"data": [ROW, ROW, ROW]}}), "instances", 1),
    4: (json.dumps({"instances": None, "dataframe_split": {"data": [ROW, ROW, ROW]}}), "dataframe_split", 3),
    5: ("{}", "default", 5),
    6: ("null", "default", 5),
    7: ("[]", "default", 5),
    8: ("0", "default", 5),
    9: ("false", "default", 5),
    10: ('""', "default", 5),
    11: ("", "error", None),
    12: ("   ", "error", None),
    13: ('{"instances": [[1, 2', "error", None),
    14: ("[1, 2]", "error", None),
    15: (json.dumps({"instances": []}), "error", None),
    16: (json.dumps({"instances": [[1, "x", 3, 4, 5, 6, 7]]}), "error", None),
    17: (json.dumps({"instances": [[1, 2, 3, 4, 5, 6], ROW]}), "error", None),
    18: (json.dumps({"instances": [[1, 2, 3, 4, 5, 6, 7, 8]]}), "error", None),
    19: (json.dumps({"dataframe_split": {"columns": []}}), "error", None),
    20: (json.dumps({"dataframe_split": {"data": None}}), "default", 5),
    21: (json.dumps({"Instances": [ROW]}), "default", 5),
    22: (json.dumps({"instances": ROW}), "error", None),
    23: (json.dumps({"dataframe_split": None}), "error", None),
    24: (json.dumps({"instances": [[1, 2, 3, 4, 5, 6, None]]}), "error", None),
    25: ('  {"instances": [[1,2,3,4,5,6,7]]}\n', "instances", 1),
    26: ("true", "error", None),
    27: (json.dumps({"instances": [[True, 2, 3, 4, 5, 6, 7]]}), "error", None),
}


def requests_frame(spark):
    rows = [(rid, body) for rid, (body, _, _) in CASES.items()]
    return spark.createDataFrame(rows, "request_id long, body string")


def test_rows_with_large_gaps_between_keys_fill_ranges_evenly(spark):
    from millstone.functions import windows

    keys = [*range(500), *range(10**9, 10**9 + 500), 10**15]
    numbered = windows.number_rows(spark.createDataFrame([(k,) for k in reversed(keys)], "k long"), ["k"], "n")
    assert numbered.orderBy("k").collect() == [(k, n) for n, k in enumerate(keys, 1)]
    empty = windows.number_rows(spark.createDataFrame([], "k long"), ["k"], "n")
    assert empty.collect() == []


def test_text_after_a_json_value_is_not_json(spark):
    from millstone.functions.columns import whole_json

    bodies = {"{} x": False, "1 2": False, "1,2": False, "1] [2": False, '{"a":1}\n{"a":2}': False, "": False, " {} ": True, "null": True, '"a]"': True}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = {r.body: r.ok for r in rows.select("body", whole_json(rows["body"]).isNotNull().alias("ok")).collect()}
    assert found == bodies
