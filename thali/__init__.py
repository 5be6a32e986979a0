"""thali: food-delivery order analytics on Apache Spark.

Raw dish-level export rows are cleaned into one current row per dish line,
loaded into a star schema (fact_orders plus date, location, restaurant,
cuisine and dish dimensions) and summarised into order, revenue and rating
reports.  Every operator is a plain function over DataFrames built from
Spark's own expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
