"""DuckDB reference queries for the star schema jobs. Tests compare each job's output against them.

New surrogate keys are arbitrary, so the queries omit ID columns wherever a job generates them.
"""

from tillworks.feed.sql import LINES_CTE
from tillworks.functions.sql import rounded_quotient

MONTHLY_AGGREGATES = """
    count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice_no) AS total_orders,
    count(*) AS total_items, sum(total_amount) AS total_revenue,
    sum(total_amount)::DOUBLE / count(*) AS avg_transaction_value, sum(quantity)::BIGINT AS total_quantity
"""

FEED_CUSTOMERS = """
    SELECT customer AS customer_id, first(land ORDER BY line_id) FILTER (land IS NOT NULL) AS country,
        min(sold_at)::DATE AS first_purchase_date, max(sold_at)::DATE AS last_purchase_date,
        count(DISTINCT invoice_no) AS total_orders, round(sum(unrounded_amount), 2) AS lifetime_value
    FROM loadable GROUP BY customer
"""

DIM_DATES_UPSERT = f"""
WITH {LINES_CTE}, new_days AS (SELECT sold_at::DATE AS d FROM loadable EXCEPT SELECT full_date FROM dim_dates)
SELECT * EXCLUDE (date_id, created_at), 'kept' AS action FROM dim_dates
UNION ALL
SELECT d, year(d), quarter(d), month(d), monthname(d), week(d), day(d), isodow(d) - 1, dayname(d), isodow(d) > 5,
    'inserted'
FROM new_days
"""

DIM_CUSTOMERS_UPSERT = f"""
WITH {LINES_CTE}, fed AS ({FEED_CUSTOMERS})
SELECT *, 'inserted' AS action FROM fed ANTI JOIN dim_customers USING (customer_id)
UNION ALL
SELECT customer_id, c.country, c.first_purchase_date, fed.last_purchase_date, fed.total_orders, fed.lifetime_value,
    'updated'
FROM fed JOIN dim_customers c USING (customer_id)
UNION ALL
SELECT * EXCLUDE (created_at, updated_at), 'kept' FROM dim_customers ANTI JOIN fed USING (customer_id)
"""

DIM_PRODUCTS_UPSERT = f"""
WITH {LINES_CTE},
fed AS (
    SELECT stock_code, first(wording ORDER BY line_id) AS description,
        {rounded_quotient("sum(unit_price)", "count(*)")} AS unit_price
    FROM loadable GROUP BY stock_code
)
SELECT stock_code, fed.description, fed.unit_price, category_id,
    CASE WHEN product_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM fed LEFT JOIN dim_products USING (stock_code)
UNION ALL
SELECT stock_code, description, unit_price, category_id, 'kept' FROM dim_products ANTI JOIN fed USING (stock_code)
"""

DIM_CUSTOMERS_RECOMPUTE = """
SELECT customer_id, country, min(invoice_date)::DATE AS first_purchase_date,
    max(invoice_date)::DATE AS last_purchase_date, count(DISTINCT invoice_no) AS total_orders,
    coalesce(sum(total_amount), 0) AS lifetime_value, c.lifetime_value - coalesce(sum(total_amount), 0) AS value_drift
FROM dim_customers c LEFT JOIN fact_transactions USING (customer_id)
GROUP BY customer_id, country, c.lifetime_value
"""

FACT_APPEND = f"""
WITH {LINES_CTE}
SELECT line_id, invoice_no, customer AS customer_id, stock_code, sold_at::DATE AS full_date, sold_at AS invoice_date,
    quantity, price AS unit_price, amount AS total_amount
FROM loadable
"""

FACT_MERGE_NEW_LINES = f"""
WITH {LINES_CTE},
flagged AS (
    SELECT sold_at, amount, EXISTS (
        SELECT 1 FROM fact_transactions f JOIN dim_products p USING (product_id)
        WHERE f.invoice_no = l.invoice_no AND f.customer_id = l.customer AND p.stock_code = l.stock_code
            AND f.invoice_date = l.sold_at AND f.quantity = l.quantity AND f.unit_price = l.price
    ) AS known
    FROM loadable l
)
SELECT sold_at::DATE AS sale_date, count(*) AS lines_offered, count(*) FILTER (known) AS lines_skipped,
    count(*) FILTER (NOT known) AS lines_inserted, coalesce(sum(amount) FILTER (NOT known), 0) AS revenue_inserted
FROM flagged GROUP BY sale_date
"""

FACT_REPLACE_MONTH = f"""
WITH {LINES_CTE},
facts AS (
    SELECT invoice_date, quantity, total_amount, false AS restated
    FROM fact_transactions WHERE date_trunc('month', invoice_date) <> DATE '2024-03-01'
    UNION ALL
    SELECT sold_at, quantity, amount, true FROM loadable WHERE date_trunc('month', sold_at) = DATE '2024-03-01'
)
SELECT invoice_date::DATE AS sale_date, count(*) AS transaction_count, sum(quantity)::BIGINT AS total_quantity,
    sum(total_amount) AS total_revenue, restated
FROM facts GROUP BY sale_date, restated
"""

FACT_DOUBLE_LOAD_REPAIR = """
SELECT transaction_id, invoice_no, total_amount, created_at, first(transaction_id) OVER loads AS kept_transaction_id
FROM fact_transactions WHERE created_at IS NOT NULL
WINDOW loads AS (
    PARTITION BY invoice_no, customer_id, product_id, date_id, invoice_date, quantity, unit_price
    ORDER BY created_at, transaction_id
)
QUALIFY created_at > first(created_at) OVER loads
"""

FACT_DERIVED_COLUMNS_REPAIR = """
WITH checked AS (
    SELECT transaction_id, invoice_no, d.full_date AS old_full_date, invoice_date::DATE AS sale_day,
        total_amount AS old_total_amount,
        coalesce(try_cast(quantity * unit_price::DECIMAL(24,2) AS DECIMAL(12,2)), total_amount) AS amount
    FROM fact_transactions LEFT JOIN dim_dates d USING (date_id)
)
SELECT * RENAME (sale_day AS full_date, amount AS total_amount)
FROM checked WHERE old_full_date IS DISTINCT FROM sale_day OR old_total_amount <> amount
"""

FACT_TABLE_LAYOUT = """
SELECT year(invoice_date) AS year, month(invoice_date) AS month, count(*) AS row_count,
    sum(total_amount) AS total_revenue, min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id,
    min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM fact_transactions GROUP BY ALL
"""

MONTHLY_METRICS = f"""
SELECT year, month, month_name, {MONTHLY_AGGREGATES} FROM fact_transactions JOIN dim_dates USING (date_id) GROUP BY ALL
"""

MONTHLY_METRICS_INCREMENTAL_REFRESH = f"""
WITH {LINES_CTE},
facts AS (
    SELECT year, month, customer_id, invoice_no, quantity, total_amount, false AS is_new
    FROM fact_transactions JOIN dim_dates USING (date_id) WHERE year IS NOT NULL AND month IS NOT NULL
    UNION ALL
    SELECT year(sold_at), month(sold_at), customer, invoice_no, quantity, amount, true FROM loadable
)
SELECT year, month, {MONTHLY_AGGREGATES}, bool_or(is_new) AS refreshed FROM facts GROUP BY ALL
"""
