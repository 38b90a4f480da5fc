"""What the reports return, stated plainly in DuckDB's SQL. The tests compare the jobs with it."""

from tillworks.feed.sql import LINES_CTE
from tillworks.functions.sql import rounded_quotient, spend_segment

_MEAN_AMOUNT = rounded_quotient("sum(total_amount)", "count(*)")

_IS_TRADE = """
    copy_no = 1 AND sold_at IS NOT NULL AND unit_price > 0 AND quantity BETWEEN -10000 AND 10000 AND NOT oversized
    AND (cancels OR quantity > 0)
"""

REVENUE_YOY = f"""
WITH months AS (
    SELECT year, month, min(month_name) AS month_name, sum(total_amount) AS total_revenue
    FROM fact_transactions JOIN dim_dates USING (date_id) WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
SELECT later.*, earlier.total_revenue AS prev_year_revenue,
    {rounded_quotient("100 * (later.total_revenue - earlier.total_revenue)", "earlier.total_revenue")} AS yoy_growth_pct
FROM months later ASOF LEFT JOIN months earlier ON later.month = earlier.month AND later.year > earlier.year
"""

REVENUE_YOY_STRICT = REVENUE_YOY.replace("ASOF LEFT", "LEFT").replace(
    "> earlier.year", "= earlier.year + 1"
)

TOP_PRODUCTS = f"""
SELECT description AS product_name, category_name, count(*) AS times_purchased, sum(total_amount) AS total_revenue,
    {_MEAN_AMOUNT} AS avg_sale_value, sum(quantity)::BIGINT AS total_quantity_sold
FROM fact_transactions JOIN dim_products USING (product_id) JOIN categories USING (category_id)
GROUP BY ALL ORDER BY total_revenue DESC, product_name NULLS LAST, category_name NULLS LAST LIMIT 20
"""

CUSTOMER_SEGMENTS = f"""
SELECT {spend_segment("lifetime_value")} AS customer_segment, count(*) AS customer_count,
    {rounded_quotient("sum(lifetime_value)", "count(lifetime_value)")} AS avg_spend,
    max(lifetime_value) AS max_spend, min(lifetime_value) AS min_spend
FROM dim_customers GROUP BY 1
"""

COUNTRY_PERFORMANCE = f"""
SELECT country, count(DISTINCT customer_id) AS unique_customers, count(*) AS transaction_count,
    sum(total_amount) AS total_revenue, {_MEAN_AMOUNT} AS avg_transaction_value,
    {rounded_quotient("total_revenue", "unique_customers")} AS revenue_per_customer
FROM fact_transactions JOIN dim_customers USING (customer_id) GROUP BY country
"""

CATEGORY_TRENDS = """
SELECT category_name, year, month, sum(total_amount) AS monthly_revenue, count(*) AS transaction_count
FROM fact_transactions JOIN dim_dates USING (date_id) JOIN dim_products USING (product_id)
    JOIN categories USING (category_id)
GROUP BY ALL
"""

DAY_OF_WEEK_ANALYSIS = f"""
SELECT day_name AS day_of_week, count(*) AS transaction_count, sum(total_amount) AS total_revenue,
    {_MEAN_AMOUNT} AS avg_transaction_value, count(DISTINCT customer_id) AS unique_customers
FROM fact_transactions JOIN dim_dates USING (date_id) GROUP BY day_name
"""

PRODUCT_FREQUENCY = """
SELECT description AS product_name, count(*) AS purchase_frequency, avg(total_amount) AS avg_sale_value
FROM fact_transactions JOIN dim_products USING (product_id)
WHERE invoice_date >= TIMESTAMP '2023-01-01 00:00:00' AND invoice_date <= TIMESTAMP '2023-12-31 00:00:00'
GROUP BY description HAVING purchase_frequency > 5
"""

REVENUE_PERIOD_GROWTH = f"""
WITH periods AS (
    SELECT grain, months, date_trunc(grain, invoice_date)::DATE AS period_start, sum(total_amount) AS revenue
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain, unnest([1, 3, 12]) AS months FROM fact_transactions)
    GROUP BY ALL
)
SELECT p.grain, p.period_start, p.revenue, b.revenue AS previous_revenue, y.revenue AS year_ago_revenue,
    {rounded_quotient("100 * (p.revenue - b.revenue)", "b.revenue")} AS growth_pct,
    {rounded_quotient("100 * (p.revenue - y.revenue)", "y.revenue")} AS yoy_growth_pct,
    sum(p.revenue) OVER (PARTITION BY p.grain, year(p.period_start) ORDER BY p.period_start) AS year_to_date
FROM periods p
LEFT JOIN periods b ON b.grain = p.grain AND b.period_start = p.period_start - to_months(p.months)
LEFT JOIN periods y ON y.grain = p.grain AND y.period_start = p.period_start - to_months(12)
"""

WEEKLY_REVENUE = """
WITH weeks AS (
    SELECT date_trunc('week', invoice_date)::DATE AS week_start, isoyear(invoice_date) AS iso_year,
        week(invoice_date) AS iso_week, count(DISTINCT invoice_no) AS total_orders,
        count(DISTINCT customer_id) AS unique_customers, sum(total_amount) AS revenue,
        coalesce(sum(total_amount) FILTER (isodow(invoice_date) > 5), 0) AS weekend_revenue
    FROM fact_transactions GROUP BY ALL
)
SELECT *, sum(revenue) OVER (ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING) AS four_week_revenue FROM weeks
"""

WEEKDAY_HOUR_HEATMAP = """
SELECT cell // 24 AS day_of_week, cell % 24 AS hour, count(transaction_id) AS transaction_count,
    count(DISTINCT invoice_no) AS total_orders, coalesce(sum(total_amount), 0) AS total_revenue
FROM range(168) cells(cell) LEFT JOIN fact_transactions ON cell = (isodow(invoice_date) - 1) * 24 + hour(invoice_date)
GROUP BY cell
"""

DASHBOARD_EXTRACT = f"""
SELECT transaction_id, invoice_no, invoice_date, f.customer_id, quantity, total_amount, country,
    CASE WHEN c.customer_id IS NOT NULL THEN {spend_segment("lifetime_value")} END AS customer_segment,
    stock_code, description AS product_name, category_name, year, quarter, month, day_name, is_weekend
FROM fact_transactions f LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
    LEFT JOIN dim_products USING (product_id) LEFT JOIN categories USING (category_id)
    LEFT JOIN dim_dates USING (date_id)
"""

REVENUE_CUBE = f"""
WITH facts AS (
    SELECT year(invoice_date) AS year, country, category_name, invoice_no, customer_id, total_amount
    FROM fact_transactions LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_products USING (product_id)
        LEFT JOIN categories USING (category_id)
)
SELECT grouping(year) = 0 AS by_year, grouping(country) = 0 AS by_country, grouping(category_name) = 0 AS by_category,
    year, country, category_name, count(*) AS transaction_count, count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, sum(total_amount) AS total_revenue,
    {rounded_quotient("total_revenue", "total_orders")} AS avg_order_value
FROM facts GROUP BY CUBE (year, country, category_name) HAVING count(*) > 0
"""

NET_REVENUE_BRIDGE = f"""
WITH {LINES_CTE}
SELECT date_trunc('month', sold_at)::DATE AS sale_month,
    coalesce(sum(unrounded_amount) FILTER (NOT cancels AND customer_id IS NOT NULL), 0) AS customer_sales,
    coalesce(sum(unrounded_amount) FILTER (NOT cancels AND customer_id IS NULL), 0) AS guest_sales,
    coalesce(sum(abs(unrounded_amount)) FILTER (cancels), 0) AS cancelled_value,
    customer_sales + guest_sales - cancelled_value AS net_revenue,
    cancelled_value / nullif(customer_sales + guest_sales, 0) AS cancellation_rate
FROM parsed WHERE {_IS_TRADE}
GROUP BY sale_month
"""

PRODUCT_RETURN_RATES = f"""
WITH {LINES_CTE},
trade AS (FROM parsed WHERE {_IS_TRADE} AND stock_code IS NOT NULL)
SELECT stock_code, count(*) FILTER (NOT cancels) AS sales, count(*) FILTER (cancels) AS cancellations,
    coalesce(sum(unrounded_amount) FILTER (NOT cancels), 0) AS sold_value,
    coalesce(sum(abs(unrounded_amount)) FILTER (cancels), 0) AS cancelled_value,
    (cancellations + 50 * any_value(usual)) / (count(*) + 50) AS return_rate,
    return_rate / nullif(any_value(usual), 0) AS times_usual
FROM (SELECT *, avg(cancels::INT) OVER () AS usual FROM trade) GROUP BY stock_code
"""

REVENUE_PRICE_VOLUME_BRIDGE = f"""
WITH sales AS (
    SELECT date_trunc('quarter', invoice_date)::DATE AS q, product_id, sum(total_amount) AS r, sum(quantity) AS u
    FROM fact_transactions GROUP BY ALL
),
earlier AS (SELECT * REPLACE ((q + INTERVAL 1 YEAR)::DATE AS q) FROM sales),
paired AS (
    SELECT coalesce(a.q, b.q) AS quarter_start, coalesce(a.product_id, b.product_id) AS product,
        coalesce(a.r, 0) AS r0, coalesce(b.r, 0) AS r1, coalesce(a.u, 0) AS u0, coalesce(b.u, 0) AS u1,
        product IS NOT NULL AND u0 > 0 AS sold_then, product IS NOT NULL AND u1 > 0 AS sold_now,
        {rounded_quotient("(u1 - u0)::BIGINT * r0::DECIMAL(18,2)", "u0")} AS volume
    FROM earlier a FULL JOIN sales b ON a.q = b.q AND a.product_id IS NOT DISTINCT FROM b.product_id
)
SELECT quarter_start, category_name, sum(r0) AS year_ago_revenue,
    coalesce(sum(volume) FILTER (sold_then AND sold_now), 0) AS volume_effect,
    coalesce(sum(r1 - r0 - volume) FILTER (sold_then AND sold_now), 0) AS price_effect,
    coalesce(sum(r1 - r0) FILTER (NOT sold_then AND sold_now), 0) AS new_products,
    coalesce(sum(r1 - r0) FILTER (sold_then AND NOT sold_now), 0) AS lost_products,
    coalesce(sum(r1 - r0) FILTER (NOT sold_then AND NOT sold_now), 0) AS unexplained, sum(r1) AS revenue
FROM paired LEFT JOIN dim_products ON product_id = product LEFT JOIN categories USING (category_id)
WHERE quarter_start IN (SELECT q FROM sales INTERSECT SELECT q FROM earlier)
GROUP BY quarter_start, category_name
"""

CANCELLATION_MATCHING = f"""
WITH {LINES_CTE},
usable AS (
    FROM parsed
    WHERE copy_no = 1 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL AND customer IS NOT NULL
        AND sold_at IS NOT NULL
),
purchases AS (FROM usable WHERE NOT cancels AND quantity > 0)
SELECT c.line_id AS cancel_line_id, c.customer AS customer_id, c.stock_code, -c.quantity::BIGINT AS cancelled_quantity,
    p.line_id AS purchase_line_id, p.quantity AS purchase_quantity,
    date_diff('minute', p.sold_at, c.sold_at) AS minutes_between
FROM usable c
LEFT JOIN purchases p ON p.customer = c.customer AND p.stock_code = c.stock_code AND p.sold_at <= c.sold_at
WHERE c.cancels AND c.quantity < 0
QUALIFY row_number() OVER (PARTITION BY c.line_id ORDER BY p.sold_at DESC, p.line_id DESC) = 1
"""

QUERY_LATENCY_REPORT = """
WITH months AS (
    SELECT query_name, date_trunc('month', logged_at)::DATE AS log_month, count(*) AS runs,
        count(execution_time_ms) AS timed_runs, avg(execution_time_ms) AS mean_ms,
        list(execution_time_ms ORDER BY execution_time_ms NULLS LAST) AS times,
        max(execution_time_ms) AS max_ms, count(*) FILTER (execution_time_ms >= 2000) AS slow_runs
    FROM query_performance_log GROUP BY ALL
)
SELECT query_name, log_month, runs, timed_runs, mean_ms, times[(50 * timed_runs + 99) // 100] AS p50_ms,
    times[(95 * timed_runs + 99) // 100] AS p95_ms, max_ms, slow_runs
FROM months
"""
