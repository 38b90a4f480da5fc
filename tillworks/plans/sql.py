"""DuckDB reference queries for the warehouse loads. Tests compare job output against their results."""

from tillworks.feed.sql import LINES_CTE, RAW_COLUMNS_SQL

WAREHOUSE_LOAD_INCREMENTAL = f"""
WITH {LINES_CTE},
facts AS (SELECT invoice_date, total_amount FROM fact_transactions UNION ALL SELECT sold_at, amount FROM loadable),
fed_customers AS (SELECT DISTINCT customer AS customer_id FROM loadable),
fed_products AS (SELECT DISTINCT stock_code FROM loadable),
fed_dates AS (SELECT DISTINCT sold_at::DATE AS full_date FROM loadable)
SELECT (SELECT count(*) FROM invoice_lines) AS rows_extracted,
    (SELECT count(*) FROM loadable) AS transactions_loaded,
    (SELECT count(*) FROM fed_customers) AS customers_loaded,
    (SELECT count(*) FROM fed_products) AS products_loaded,
    (SELECT count(*) FROM fed_dates) AS dates_loaded,
    count(*) AS transaction_count,
    (SELECT count(*) FROM dim_customers FULL JOIN fed_customers USING (customer_id)) AS customer_count,
    (SELECT count(*) FROM dim_products FULL JOIN fed_products USING (stock_code)) AS product_count,
    (SELECT count(*) FROM dim_dates FULL JOIN fed_dates USING (full_date)) AS date_count,
    count(*) FILTER (total_amount < 0) AS negative_amounts, sum(total_amount) AS total_revenue,
    min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM facts
"""

WAREHOUSE_LOAD_RESTARTABLE = f"""
WITH {LINES_CTE},
loaded AS (
    SELECT batch_id, amount, customer, stock_code, sold_at::DATE AS d
    FROM faultless QUALIFY row_number() OVER (PARTITION BY batch_id, {RAW_COLUMNS_SQL}) = 1
),
marked AS (
    SELECT *,
        batch_id = min(batch_id) OVER (PARTITION BY customer)
            AND customer NOT IN (SELECT customer_id FROM dim_customers) AS new_customer,
        batch_id = min(batch_id) OVER (PARTITION BY stock_code)
            AND stock_code NOT IN (SELECT stock_code FROM dim_products) AS new_product,
        batch_id = min(batch_id) OVER (PARTITION BY d) AND d NOT IN (SELECT full_date FROM dim_dates) AS new_day
    FROM loaded
),
batches AS (SELECT batch_id, count(*) AS rows_extracted FROM invoice_lines GROUP BY batch_id)
SELECT batch_id, rows_extracted, count(amount) AS transactions_loaded, coalesce(sum(amount), 0) AS revenue_loaded,
    count(DISTINCT customer) FILTER (new_customer) AS customers_inserted,
    count(DISTINCT stock_code) FILTER (new_product) AS products_inserted,
    count(DISTINCT d) FILTER (new_day) AS dates_inserted,
    (SELECT count(*) FROM fact_transactions) + sum(count(amount)) OVER (ORDER BY batch_id)::BIGINT AS transaction_count
FROM batches LEFT JOIN marked USING (batch_id) GROUP BY batch_id, rows_extracted
"""

WAREHOUSE_DATABASE_EXPORT = """
WITH customers AS (
    SELECT customer_id, if(length(country) > 50, 'too_long', 'exported') AS outcome FROM dim_customers
), products AS (
    SELECT product_id, CASE WHEN length(stock_code) > 50 THEN 'too_long'
        WHEN EXISTS (FROM dim_products o WHERE o.stock_code = p.stock_code AND o.product_id < p.product_id)
        THEN 'duplicate_key' ELSE 'exported' END AS outcome
    FROM dim_products p
), dates AS (
    SELECT date_id, CASE WHEN length(month_name) > 20 OR length(day_name) > 20 THEN 'too_long'
        WHEN EXISTS (FROM dim_dates o WHERE o.full_date = d.full_date AND o.date_id < d.date_id)
        THEN 'duplicate_key' ELSE 'exported' END AS outcome
    FROM dim_dates d
), facts AS (
    SELECT quantity * unit_price::DECIMAL(24,2) AS amount, CASE WHEN length(invoice_no) > 50 THEN 'too_long'
        WHEN quantity <= 0 THEN 'bad_quantity'
        WHEN abs(amount) >= 10000000000 THEN 'amount_range'
        WHEN customer_id IS NOT NULL
             AND customer_id NOT IN (SELECT customer_id FROM customers WHERE outcome = 'exported')
          OR product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE outcome = 'exported')
          OR date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dates WHERE outcome = 'exported')
        THEN 'bad_reference' ELSE 'exported' END AS outcome
    FROM fact_transactions
)
SELECT 'fact_transactions' AS table_name, outcome, count(*) AS row_count, sum(amount) AS revenue FROM facts GROUP BY ALL
UNION ALL SELECT 'dim_customers', outcome, count(*), NULL FROM customers GROUP BY outcome
UNION ALL SELECT 'dim_products', outcome, count(*), NULL FROM products GROUP BY outcome
UNION ALL SELECT 'dim_dates', outcome, count(*), NULL FROM dates GROUP BY outcome
"""
