"""A term index that grows by deliveries equals one that is built anew."""

from __future__ import annotations

from tessella.plans import plot_index, plots
from tessella.session import scratch_path
from tessella.sources import delimited
from tests.conftest import normalise

# Made-up plots: a repeated id and text, an empty plot, and two lines that cannot be parsed.
LINES = [(1, "7\tA dog meets a cat"), (2, "8\tThe cat, the dog, the cat"), (3, "9\t"), (4, "no id"), (5, "7\tA dog meets a cat"), (6, "10\tOne bird sings"), (7, "x\tbird"), (8, "11\tbird dog")]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "line_id long, value string")


def _rows(df):
    return normalise([tuple(r) for r in df.collect()], 12)


def test_deliveries_equal_one_build(spark):
    folder = scratch_path(spark, "index-test")
    for part in (LINES[:4], LINES[4:6], LINES[2:6], LINES[6:], LINES[6:], []):
        index = plot_index.add_plots(_frame(spark, part), folder)
    assert _rows(index) == _rows(plots.term_index(delimited.plot_records(_frame(spark, LINES))))
    assert sorted(tuple(r) for r in plot_index.rejected_lines(spark, folder).collect()) == [LINES[3], LINES[6]]


def test_old_texts_are_not_read_again(spark):
    folder = scratch_path(spark, "index-test")
    plot_index.add_plots(_frame(spark, LINES[:2]), folder)
    changed = plot_index.add_plots(_frame(spark, [(1, "7\tzebra"), (9, "12\tdog")]), folder)
    assert changed.where("term = 'zebra'").count() == 0 and {r.df for r in changed.where("term = 'dog'").collect()} == {3}


def test_mended_line(spark):
    folder = scratch_path(spark, "index-test")
    plot_index.add_plots(_frame(spark, [(4, "no id")]), folder)
    assert plot_index.add_plots(_frame(spark, [(4, "5\tmended")]), folder).count() == 1
