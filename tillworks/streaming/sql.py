"""DuckDB reference queries that tests compare with each streaming job's output once the whole feed is processed."""

from tillworks.feed.sql import LINES_CTE, RAW_COLUMNS_SQL
from tillworks.functions.sql import spend_segment
from tillworks.star.sql import FACT_APPEND, FEED_CUSTOMERS, MONTHLY_AGGREGATES

STREAM_FACT_LOAD = f"SELECT * EXCLUDE (line_id) FROM ({FACT_APPEND})"

STREAM_CUSTOMER_TOTALS = f"WITH {LINES_CTE} {FEED_CUSTOMERS}"

STREAM_MONTHLY_METRICS = f"""
WITH {LINES_CTE},
facts AS (SELECT sold_at, customer AS customer_id, invoice_no, quantity, amount AS total_amount FROM loadable)
SELECT year(sold_at) AS year, month(sold_at) AS month, monthname(sold_at) AS month_name, {MONTHLY_AGGREGATES}
FROM facts GROUP BY ALL
"""

STREAM_HOURLY_REVENUE = f"""
WITH {LINES_CTE},
punctual AS (
    FROM faultless WHERE received_at <= sold_at + INTERVAL 24 HOURS QUALIFY row_number() OVER (PARTITION BY {RAW_COLUMNS_SQL}) = 1
)
SELECT date_trunc('hour', sold_at) AS hour_start, land AS country, count(*) AS lines,
    sum(quantity)::BIGINT AS total_quantity, sum(amount) AS revenue
FROM punctual GROUP BY hour_start, land
"""

STREAM_QUALITY_MONITOR = f"""
WITH {LINES_CTE}
SELECT received_at::DATE AS received_date, count(*) AS lines, count(*) - count(customer_id) AS null_customer,
    count(*) - count(description) AS null_description, count(customer_id) - count(customer) AS bad_customer,
    count(*) - count(sold_at) AS bad_date, count(*) FILTER (cancels) AS cancelled,
    count(*) - count(*) FILTER (quantity > 0 AND unit_price > 0) AS not_positive,
    count(*) FILTER (quantity > 10000) AS outliers, count(*) - count(fault) AS passed, passed / lines AS pass_rate
FROM parsed GROUP BY received_date
"""

STREAM_SEGMENT_UPGRADES = f"""
WITH {LINES_CTE},
running AS (
    SELECT line_id, customer, unrounded_amount,
        coalesce(lifetime_value, 0) + sum(unrounded_amount) OVER (PARTITION BY customer ORDER BY line_id) AS reached
    FROM loadable LEFT JOIN dim_customers c ON c.customer_id = customer
)
SELECT line_id, customer AS customer_id, {spend_segment("reached - unrounded_amount")} AS from_segment,
    {spend_segment("reached")} AS to_segment, reached AS running_value
FROM running WHERE from_segment <> to_segment
"""
