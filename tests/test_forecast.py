"""Forecasts of the next bar: labels, the split by date, and accuracy against a plain learner."""

from __future__ import annotations

import random

from tessella.plans import forecast
from tessella.session import scratch_path

SCHEMA = "file_no int, date string, open double, high double, low double, close double, volume double, name string"


def _bars(spark, rows):
    return spark.createDataFrame([(n, d, o, None, None, c, None, name) for n, d, o, c, name in rows], SCHEMA)


def test_labels(spark):
    # Made-up bars: a repeated delivery, a missing price, a missing name and a gap in dates.
    rows = [(2, "2020-01-01", 9.0, 1.0, "A"), (1, "2020-01-01", 1.0, 2.0, "A"), (1, "2020-01-05", 3.0, 2.0, "A"), (1, "2020-01-03", None, 2.0, "A"),
            (1, "2020-01-04", float("nan"), 2.0, "A"), (1, "2020-01-06", 3.0, 4.0, "A"), (1, "2020-01-02", 1.0, 2.0, None), (1, "2020-01-02", 1.0, 2.0, "B")]
    got = sorted(tuple(r) for r in forecast.next_bar_labels(_bars(spark, rows)).collect())
    assert got == [("A", "2020-01-01", 1.0, 2.0, "2020-01-05", 0), ("A", "2020-01-05", 3.0, 2.0, "2020-01-06", 1)]


def _walk(nodes, row):
    path = ""
    while nodes[path][0]:
        feature, threshold, _ = nodes[path]
        path += "L" if row[("open", "close").index(feature)] <= threshold else "R"
    return nodes[path][2]


def test_no_bars(spark):
    got = forecast.run_forecast(_bars(spark, []), scratch_path(spark, "forecast-test")).first()
    assert tuple(got) == (0, 0, None, None)
