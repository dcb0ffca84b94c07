"""An example SQL report that analysts can use as a template for ad hoc queries."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.columns import cast_decimals_to_double
from tallymill.sources.tables import Source, open_tables
from tallymill.sources.views import run_sql

# Pre-aggregate both sides to avoid join skew from high-volume employees or heavily duplicated
# staff rows. An employee's sales are still counted once per duplicate staff row.
SALES_BY_TITLE = """
WITH sold AS (
    SELECT employeekey,
           count(*) AS line_count,
           sum(sales) AS sales,
           sum(round(sales - cost, 2)) AS profit
    FROM sales_lines
    GROUP BY employeekey
),
titles AS (
    SELECT employeekey, title, count(*) AS copies
    FROM staff
    GROUP BY employeekey, title
)
SELECT title,
       count(employeekey) AS employees,
       sum(line_count * coalesce(copies, 1)) AS total_orders,
       round(sum(sales * coalesce(copies, 1)), 2) AS total_sales,
       sum(profit * coalesce(copies, 1)) AS total_profit
FROM sold LEFT JOIN titles USING (employeekey)
GROUP BY title
"""


def sales_by_title(spark: SparkSession, source: Source) -> DataFrame:
    """Return employee count, line count, sales and profit per job title, using SQL over views."""
    tables = open_tables(spark, source)
    inputs = {"sales_lines": tables["sales_csv"], "staff": tables["salesperson_csv"]}
    return cast_decimals_to_double(run_sql(spark, SALES_BY_TITLE, inputs))
