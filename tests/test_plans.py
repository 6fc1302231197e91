"""Physical-plan shape: pruning and pushdown reach the scan, aggregates are partial,
top-k is limited per partition, and built-in paths stay out of Python."""

from __future__ import annotations

from tessella.plans import flights, plots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_reads_only_needed_columns(spark, sf001):
    text = _formatted(flights.route_counts(spark, sf001))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines
    for line in schema_lines:
        assert "origin_airport_id" in line and "passengers" in line
        assert "seats" not in line and "origin_city_name" not in line


def test_filter_pushed_into_scan(spark, sf001):
    text = _formatted(plots.leading_queries(spark, sf001))
    assert "PushedFilters" in text and "line_no" in text.split("PushedFilters", 1)[1].splitlines()[0]


def test_aggregates_are_partial(spark, sf001):
    plan = _plan(flights.airport_out_degree(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    plan = _plan(flights.top_destinations_per_origin(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_global_top_k_is_take_ordered(spark, sf001):
    plan = _plan(plots.top_document_frequency_terms(spark, sf001))
    assert "TakeOrderedAndProject" in plan
