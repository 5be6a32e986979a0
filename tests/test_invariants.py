"""Laws every report keeps: partitioning does not matter, breakdowns add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import normalized
from thali.operators import concentration, geography, kpis, trends
from thali.plans.context import clean_lines


def test_results_do_not_depend_on_partitioning(spark, data_root):
    lines = clean_lines(spark, f"{data_root}/odd")
    for report in (kpis.kpi_summary, geography.top_dishes_per_city,
                   concentration.restaurant_pareto, trends.mom_revenue_growth):
        one = normalized(report(lines.coalesce(1)).collect())
        many = normalized(report(lines.repartition(13, "dish_name")).collect())
        assert one == many, report.__name__


def test_breakdowns_add_up_to_the_totals(spark, data_root):
    lines = clean_lines(spark, f"{data_root}/odd")
    total = kpis.kpi_summary(lines).first()
    for breakdown in (trends.monthly_trend(lines), kpis.slice_metrics(lines),
                      geography.state_city_rollup(lines).where("rollup_level = 'city'")):
        sums = breakdown.agg(F.sum("total_orders"), F.sum("total_revenue")).first()
        assert (sums[0], sums[1]) == (total.total_orders, total.total_revenue)


def test_pareto_never_falls_and_ends_at_one_hundred(spark, data_root):
    lines = clean_lines(spark, f"{data_root}/odd")
    shares = [r.cumulative_revenue_pct for r in concentration.restaurant_pareto(lines).collect()]
    assert all(a <= b for a, b in zip(shares, shares[1:]))
    assert abs(shares[-1] - 100.0) < 1e-9
