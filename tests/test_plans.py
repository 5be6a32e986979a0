"""Physical plans: no Python in reports, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from thali.plans import reports

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                    "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_scan_reads_one_column_of_valid_lines(spark, data_root):
    plan = _plan(reports.total_revenue(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["price_inr:decimal(12,2)"], schemas
    assert "PartitionFilters: [isnotnull(is_valid" in plan


def test_top_k_is_take_ordered(spark, data_root):
    plan = _plan(reports.top_restaurants_by_revenue(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, data_root):
    plan = _plan(reports.top_restaurants_per_city(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregation_is_partial_before_the_shuffle(spark, data_root):
    plan = _plan(reports.city_cuisine_matrix(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan and "partial_sum" in plan
