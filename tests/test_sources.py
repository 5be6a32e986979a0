"""Reading exports as CSV and rebuilding lines from the star."""

from __future__ import annotations

from decimal import Decimal

from tests.compare import normalized
from thali.operators import kpis, menu, star
from thali.operators.cleaning import clean_order_lines, quarantine_invalid_lines
from thali.plans.context import clean_lines
from thali.sources.tables import read_exports

# made-up export rows: a good line, a bad date, a price written as n/a
CSV = """line_id,batch_id,ingested_at,order_date,state,city,location,restaurant_name,outlet_id,category,dish_name,price_inr,rating,rating_count
1,7,2025-01-02 10:00:00,2025-01-01,North,Alder,Centre,A,,Curry,Dal,500.00,4.5,120
2,7,2025-01-02 10:00:00,2025-02-30,North,Alder,Centre,A,,Curry,Dal,150.00,4.1,7
3,7,2025-01-02 10:00:00,2025-01-01,North,Alder,Centre,A,,Curry,Dal,n/a,4.1,7
"""


def test_csv_exports_read_with_declared_types(spark, scratch):
    path = f"{scratch}/exports.csv"
    with open(path, "w") as out:
        out.write(CSV)
    raw = read_exports(spark, path, fmt="csv")
    assert raw.schema.simpleString().startswith("struct<line_id:bigint,batch_id:bigint")
    rows = {r.line_id: r for r in raw.collect()}
    assert rows[1].price_inr == Decimal("500.00") and rows[2].order_date is None
    assert rows[3].price_inr is None
    assert [r.line_id for r in clean_order_lines(raw).collect()] == [1]
    reasons = {r.line_id: r.reasons for r in quarantine_invalid_lines(raw).collect()}
    assert reasons == {2: ["missing_order_date"], 3: ["missing_price"]}


def test_reports_over_the_star_equal_reports_over_lines(spark, data_root):
    lines = clean_lines(spark, f"{data_root}/sf0.001")
    dims = {name: build(lines) for name, build in star.DIMENSION_BUILDERS.items()}
    fact = star.build_fact_orders(lines)
    measures = star.star_lines(fact, dims, ["price_inr", "rating"])
    assert "Join" not in measures._jdf.queryExecution().optimizedPlan().toString()
    assert normalized(kpis.kpi_summary(measures).collect()) == normalized(
        kpis.kpi_summary(lines).collect())
    by_cuisine = star.star_lines(fact, dims, ["category", "rating"])
    assert normalized(menu.cuisine_performance(by_cuisine).collect()) == normalized(
        menu.cuisine_performance(lines).collect())
