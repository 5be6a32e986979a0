"""Report jobs over the clean lines of a source folder.

Each job takes a session and the folder holding the raw tables and returns
the report as a lazy DataFrame.  The clean lines come from
``thali.plans.context.clean_lines``, written once per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thali.operators import anomalies, concentration, geography, kpis, menu, segments, trends
from thali.plans.context import clean_lines


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of clean dish lines."""
    return kpis.total_orders(clean_lines(spark, source_dir))


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of clean line prices."""
    return kpis.total_revenue(clean_lines(spark, source_dir))


def avg_dish_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per dish line."""
    return kpis.avg_dish_price(clean_lines(spark, source_dir))


def avg_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating of rated lines."""
    return kpis.avg_rating_kpi(clean_lines(spark, source_dir))


def high_rating_percentage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of lines rated 4.0 or more."""
    return kpis.high_rating_percentage(clean_lines(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five core KPIs in one row."""
    return kpis.kpi_summary(clean_lines(spark, source_dir))


def state_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five core KPIs per state."""
    return kpis.state_kpis(clean_lines(spark, source_dir))


def slice_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five core KPIs per year, quarter, state and cuisine."""
    return kpis.slice_metrics(clean_lines(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per month."""
    return trends.monthly_trend(clean_lines(spark, source_dir))


def quarterly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per quarter."""
    return trends.quarterly_trend(clean_lines(spark, source_dir))


def yearly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per year."""
    return trends.yearly_trend(clean_lines(spark, source_dir))


def weekday_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per weekday."""
    return trends.weekday_trend(clean_lines(spark, source_dir))


def mom_order_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-on-month change in orders."""
    return trends.mom_order_growth(clean_lines(spark, source_dir))


def mom_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-on-month change in revenue."""
    return trends.mom_revenue_growth(clean_lines(spark, source_dir))


def yoy_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue against the same month a year earlier."""
    return trends.yoy_monthly_growth(clean_lines(spark, source_dir))


def rolling_three_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue with its three-calendar-month total."""
    return trends.rolling_three_month_revenue(clean_lines(spark, source_dir))


def cuisine_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders and share per cuisine."""
    return trends.cuisine_monthly_trend(clean_lines(spark, source_dir))


def city_mom_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-on-month revenue change per city."""
    return trends.city_mom_revenue_growth(clean_lines(spark, source_dir))


def new_restaurants_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants selling for the first time per month."""
    return trends.new_restaurants_per_month(clean_lines(spark, source_dir))


def top_cities_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest cities."""
    return geography.top_cities_by_orders(clean_lines(spark, source_dir))


def top_cities_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-earning cities."""
    return geography.top_cities_by_revenue(clean_lines(spark, source_dir))


def city_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's share of revenue."""
    return geography.city_revenue_share(clean_lines(spark, source_dir))


def state_city_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per city, state and in total."""
    return geography.state_city_rollup(clean_lines(spark, source_dir))


def city_cuisine_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and rating per city and cuisine."""
    return geography.city_cuisine_matrix(clean_lines(spark, source_dir))


def top_dishes_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three most ordered dishes per city."""
    return geography.top_dishes_per_city(clean_lines(spark, source_dir))


def top_restaurants_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest-earning restaurants per city."""
    return geography.top_restaurants_per_city(clean_lines(spark, source_dir))


def top_locations_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three busiest locations per city."""
    return geography.top_locations_per_city(clean_lines(spark, source_dir))


def top_restaurants_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten restaurants with most lines."""
    return menu.top_restaurants_by_orders(clean_lines(spark, source_dir))


def top_restaurants_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten restaurants with most revenue."""
    return menu.top_restaurants_by_revenue(clean_lines(spark, source_dir))


def top_dishes_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most ordered dishes."""
    return menu.top_dishes_by_orders(clean_lines(spark, source_dir))


def top_dishes_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten dishes with most revenue."""
    return menu.top_dishes_by_revenue(clean_lines(spark, source_dir))


def cuisine_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and mean rating per cuisine."""
    return menu.cuisine_performance(clean_lines(spark, source_dir))


def busy_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants with at least 100 lines."""
    return menu.busy_restaurants(clean_lines(spark, source_dir))


def weighted_cuisine_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cuisine ratings weighted by rating counts."""
    return menu.weighted_cuisine_rating(clean_lines(spark, source_dir))


def orders_by_price_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue per price band."""
    return menu.orders_by_price_range(clean_lines(spark, source_dir))


def price_band_by_cuisine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per price band within each cuisine."""
    return menu.price_band_by_cuisine(clean_lines(spark, source_dir))


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per rating value."""
    return menu.rating_distribution(clean_lines(spark, source_dir))


def restaurant_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last selling day per restaurant."""
    return menu.restaurant_activity_span(clean_lines(spark, source_dir))


def dish_price_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price spread of each dish."""
    return menu.dish_price_dispersion(clean_lines(spark, source_dir))


def restaurant_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative revenue share by restaurant."""
    return concentration.restaurant_pareto(clean_lines(spark, source_dir))


def dish_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative revenue share by dish."""
    return concentration.dish_pareto(clean_lines(spark, source_dir))


def city_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative revenue share by city."""
    return concentration.city_pareto(clean_lines(spark, source_dir))


def pareto_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants bringing the first 80 percent of revenue."""
    return concentration.pareto_leaders(clean_lines(spark, source_dir))


def cuisine_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cuisine segments by volume and rating."""
    return segments.cuisine_opportunities(clean_lines(spark, source_dir))


def restaurant_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant segments by volume and rating."""
    return segments.restaurant_opportunities(clean_lines(spark, source_dir))


def dish_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dish segments by volume and rating."""
    return segments.dish_opportunities(clean_lines(spark, source_dir))


def price_band_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue per price band and month."""
    return menu.price_band_monthly_trend(clean_lines(spark, source_dir))


def restaurant_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean rating per restaurant and its change."""
    return menu.restaurant_rating_trend(clean_lines(spark, source_dir))


def dish_menu_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a restaurant's typical dish price changed."""
    return menu.dish_menu_price_changes(clean_lines(spark, source_dir))


def dish_rating_by_price_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and mean rating of each dish per price band."""
    return menu.dish_rating_by_price_band(clean_lines(spark, source_dir))


def price_change_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders before and after a restaurant changed a dish's price."""
    return menu.price_change_response(clean_lines(spark, source_dir))


def city_demand_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a city's orders jumped or collapsed."""
    return anomalies.city_demand_anomalies(clean_lines(spark, source_dir))


def revenue_growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue change split by restaurants, orders and prices."""
    return trends.revenue_growth_drivers(clean_lines(spark, source_dir))
