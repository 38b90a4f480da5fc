"""DuckDB reference queries that the tests use to verify the output of the customer jobs."""

from tillworks.functions.sql import rounded_quotient, spend_segment
from tillworks.quality.sql import CALENDAR_CTE

_ORDERS_CTE = """
orders AS (
    SELECT customer_id, invoice_no, min(invoice_date) AS order_time, count(*) AS lines, sum(total_amount) AS order_value
    FROM fact_transactions WHERE customer_id IS NOT NULL GROUP BY ALL
)
"""

CUSTOMER_RFM_SCORES = """
WITH measures AS (
    SELECT customer_id,
        (SELECT max(invoice_date)::DATE FROM fact_transactions) - max(invoice_date)::DATE AS recency_days,
        count(DISTINCT invoice_no) AS frequency, sum(total_amount) AS monetary
    FROM fact_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM measures
"""

CUSTOMER_ORDER_HISTORY = f"""
WITH {_ORDERS_CTE}
SELECT *, row_number() OVER history AS order_number,
    order_time::DATE - lag(order_time::DATE) OVER history AS days_since_previous,
    sum(order_value) OVER history AS running_value
FROM orders WINDOW history AS (PARTITION BY customer_id ORDER BY order_time, invoice_no)
"""

ORDER_VALUE_PERCENTILES = f"""
WITH {_ORDERS_CTE},
countries AS (
    SELECT country, count(*) AS n, sum(order_value) AS total, list(order_value ORDER BY order_value) AS sorted
    FROM orders JOIN dim_customers USING (customer_id) GROUP BY country
)
SELECT country, n AS orders, {rounded_quotient("total", "n")} AS mean_value, sorted[(25 * n + 99) // 100] AS p25,
    sorted[(50 * n + 99) // 100] AS p50, sorted[(75 * n + 99) // 100] AS p75, sorted[(99 * n + 99) // 100] AS p99,
    sorted[n] AS max_value
FROM countries
"""

SEGMENT_MIGRATION = f"""
WITH facts AS (SELECT *, year(invoice_date) AS sold_in FROM fact_transactions WHERE customer_id IS NOT NULL),
standings AS (
    SELECT year, customer_id, sum(total_amount) FILTER (sold_in < year) AS opening, sum(total_amount) AS closing
    FROM facts JOIN (SELECT DISTINCT sold_in AS year FROM facts) ON sold_in <= year GROUP BY ALL
)
SELECT year, CASE WHEN opening IS NULL THEN 'None' ELSE {spend_segment("opening")} END AS from_segment,
    {spend_segment("closing")} AS to_segment, count(*) AS customers, sum(closing - coalesce(opening, 0)) AS revenue
FROM standings GROUP BY ALL
"""

COHORT_RETENTION = """
WITH facts AS (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_transactions WHERE customer_id IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM facts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE) AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(total_amount) AS revenue
FROM facts JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

NEW_VS_RETURNING_REVENUE = """
WITH facts AS (SELECT *, date_trunc('month', invoice_date)::DATE AS sale_month FROM fact_transactions),
visits AS (SELECT DISTINCT customer_id, sale_month FROM facts)
SELECT f.sale_month,
    CASE WHEN f.customer_id IS NULL THEN 'unknown' WHEN v.sale_month IS NULL THEN 'new'
        WHEN date_diff('month', v.sale_month, f.sale_month) = 1 THEN 'retained' ELSE 'reactivated' END AS customer_type,
    count(DISTINCT f.customer_id) AS customers, count(DISTINCT invoice_no) AS total_orders, sum(total_amount) AS revenue
FROM facts f ASOF LEFT JOIN visits v ON f.customer_id = v.customer_id AND f.sale_month > v.sale_month GROUP BY ALL
"""

ROLLING_ACTIVE_CUSTOMERS = f"""
WITH {CALENDAR_CTE}, visits AS (SELECT DISTINCT customer_id, invoice_date::DATE AS d FROM fact_transactions)
SELECT sale_date, count(DISTINCT customer_id) FILTER (d = sale_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (d > sale_date - 30) AS active_30d, count(DISTINCT customer_id) AS active_90d
FROM calendar LEFT JOIN visits ON d BETWEEN sale_date - 89 AND sale_date GROUP BY sale_date
"""
