"""DuckDB reference queries used in tests to verify the output of the data-quality jobs."""

from tillworks.feed.sql import LINES_CTE
from tillworks.functions.sql import normalize_name
from tillworks.schemas import STAR_TABLES

CALENDAR_CTE = """
calendar AS (
    SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))::DATE AS sale_date
    FROM fact_transactions
)
"""

WAREHOUSE_VALIDATION_REPORT = """
SELECT count(*) AS transaction_count, (SELECT count(*) FROM dim_customers) AS customer_count,
    (SELECT count(*) FROM dim_products) AS product_count, count(*) FILTER (total_amount < 0) AS negative_amounts,
    sum(total_amount) AS total_revenue, min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice,
    strftime(first_invoice, '%Y-%m-%d %H:%M:%S') || ' to ' || strftime(last_invoice, '%Y-%m-%d %H:%M:%S') AS date_range
FROM fact_transactions
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in STAR_TABLES
)

WAREHOUSE_CONSTRAINT_AUDIT = """
WITH f AS (FROM fact_transactions), c AS (FROM dim_customers), p AS (FROM dim_products), d AS (FROM dim_dates),
findings(check_name, n) AS (
    SELECT 'customer_reference', count(customer_id) FROM f ANTI JOIN c USING (customer_id)
    UNION ALL SELECT 'product_reference', count(product_id) FROM f ANTI JOIN p USING (product_id)
    UNION ALL SELECT 'date_reference', count(date_id) FROM f ANTI JOIN d USING (date_id)
    UNION ALL SELECT 'category_reference', count(category_id) FROM p ANTI JOIN categories USING (category_id)
    UNION ALL SELECT 'quantity_positive', count(*) FROM f WHERE quantity <= 0
    UNION ALL SELECT 'total_amount', count(*) FROM f WHERE total_amount <> quantity * unit_price::DECIMAL(24,2)
    UNION ALL SELECT 'required_values', count(*) FROM f WHERE transaction_id IS NULL OR invoice_no IS NULL
        OR invoice_date IS NULL OR quantity IS NULL OR unit_price IS NULL
    UNION ALL SELECT 'required_values', count(*) FROM c WHERE customer_id IS NULL
    UNION ALL SELECT 'required_values', count(*) FROM p WHERE product_id IS NULL OR stock_code IS NULL
    UNION ALL SELECT 'required_values', count(*) FROM d WHERE date_id IS NULL OR full_date IS NULL
    UNION ALL SELECT 'text_length', count(*) FROM f WHERE length(invoice_no) > 50
    UNION ALL SELECT 'text_length', count(*) FROM p WHERE length(stock_code) > 50
    UNION ALL SELECT 'text_length', count(*) FROM c WHERE length(country) > 50
    UNION ALL SELECT 'text_length', count(*) FROM d WHERE length(month_name) > 20
    UNION ALL SELECT 'text_length', count(*) FROM d WHERE length(day_name) > 20
    UNION ALL SELECT 'fact_key', count(transaction_id) - count(DISTINCT transaction_id) FROM f
    UNION ALL SELECT 'customer_key', count(customer_id) - count(DISTINCT customer_id) FROM c
    UNION ALL SELECT 'product_key', count(product_id) - count(DISTINCT product_id) FROM p
    UNION ALL SELECT 'product_key', count(stock_code) - count(DISTINCT stock_code) FROM p
    UNION ALL SELECT 'date_key', count(date_id) - count(DISTINCT date_id) FROM d
    UNION ALL SELECT 'date_key', count(full_date) - count(DISTINCT full_date) FROM d
)
SELECT check_name, sum(n)::BIGINT AS violations FROM findings GROUP BY check_name
"""

FACT_GRAIN_VIOLATIONS = """
SELECT invoice_no, product_id, count(*) AS fact_rows, count(DISTINCT created_at) AS loads,
    sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_revenue,
    min(transaction_id) AS first_transaction_id
FROM fact_transactions WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

FACT_ORPHANS = f"""
WITH {LINES_CTE},
checked AS (
    SELECT line_id, customer AS customer_id, stock_code, sold_at::DATE AS full_date,
        customer NOT IN (SELECT customer_id FROM dim_customers) AS missing_customer,
        stock_code NOT IN (SELECT stock_code FROM dim_products) AS missing_product,
        sold_at::DATE NOT IN (SELECT full_date FROM dim_dates) AS missing_date
    FROM loadable
)
SELECT * FROM checked WHERE missing_customer OR missing_product OR missing_date
"""

FEED_WAREHOUSE_RECONCILIATION = f"""
WITH {LINES_CTE},
fed AS (
    SELECT invoice_no, stock_code, sum(quantity)::BIGINT AS feed_quantity, sum(amount) AS feed_amount
    FROM loadable GROUP BY ALL
),
held AS (
    SELECT invoice_no, stock_code, sum(quantity)::BIGINT AS stored_quantity, sum(total_amount) AS stored_amount
    FROM fact_transactions JOIN dim_products USING (product_id) GROUP BY ALL
)
SELECT invoice_no, stock_code,
    CASE WHEN stored_quantity IS NULL THEN 'feed_only' WHEN feed_quantity IS NULL THEN 'warehouse_only'
        ELSE 'differs' END AS status,
    feed_quantity, feed_amount, stored_quantity, stored_amount
FROM fed FULL JOIN held USING (invoice_no, stock_code)
WHERE invoice_no IN (SELECT invoice_no FROM fed INTERSECT SELECT invoice_no FROM held)
    AND (feed_quantity IS DISTINCT FROM stored_quantity OR feed_amount IS DISTINCT FROM stored_amount)
"""

INVOICE_HEADER_CONFLICTS = f"""
WITH {LINES_CTE}
SELECT invoice_no, count(*) AS lines, count(DISTINCT customer) AS customers, count(DISTINCT land) AS countries,
    count(DISTINCT sold_at) AS sale_times
FROM parsed WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING customers > 1 OR countries > 1 OR sale_times > 1
"""

PRODUCT_DESCRIPTION_CONFLICTS = f"""
WITH {LINES_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code, wording) AS uses FROM loadable)
SELECT stock_code, count(*) AS lines, count(DISTINCT wording) AS wordings,
    first(wording ORDER BY line_id) AS first_description,
    first(wording ORDER BY uses DESC, line_id) AS common_description, max(uses) AS common_lines
FROM counted GROUP BY stock_code HAVING wordings > 1
"""

MISSING_TRADING_DAYS = """
WITH days AS (
    SELECT DISTINCT country, invoice_date::DATE AS d FROM fact_transactions JOIN dim_customers USING (customer_id)
),
steps AS (SELECT *, lag(d) OVER (PARTITION BY country ORDER BY d) AS previous FROM days)
SELECT country, previous + 1 AS gap_start, d - 1 AS gap_end, d - previous - 1 AS gap_days
FROM steps WHERE d - previous > 1
"""

PRICE_OUTLIERS = """
WITH priced AS (FROM fact_transactions WHERE product_id IS NOT NULL AND unit_price > 0),
medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5
)
SELECT transaction_id, product_id, unit_price, median_price,
    CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (product_id) WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
"""

DAILY_REVENUE_ANOMALIES = f"""
WITH {CALENDAR_CTE},
daily AS (
    SELECT sale_date, coalesce(sum(total_amount), 0) AS revenue
    FROM calendar LEFT JOIN fact_transactions ON invoice_date::DATE = sale_date GROUP BY sale_date
),
baselines AS (
    SELECT sale_date + 7 * weeks::INT AS sale_date, avg(revenue) AS baseline_mean,
        CASE WHEN count(DISTINCT revenue) > 1 THEN stddev_samp(revenue) END AS deviation
    FROM (SELECT *, unnest(range(1, 9)) AS weeks FROM daily) GROUP BY 1 HAVING count(*) = 8
)
SELECT sale_date, revenue, baseline_mean, (revenue - baseline_mean) / deviation AS z_score,
    coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM daily LEFT JOIN baselines USING (sale_date)
"""

CUSTOMER_COUNTRY_CONFLICTS = f"""
WITH {LINES_CTE},
fed AS (
    SELECT customer AS customer_id, land, min(sold_at) AS first_seen, max(sold_at) AS last_seen
    FROM loadable WHERE land <> '' GROUP BY customer, land
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY last_seen DESC, land DESC) = 1
)
SELECT customer_id, country AS stored_country, land AS feed_country, first_seen, last_seen,
    CASE WHEN country IS NULL THEN 'missing' WHEN {normalize_name("country")} = {normalize_name("land")} THEN 'spelling'
         ELSE 'moved' END AS status
FROM dim_customers JOIN fed USING (customer_id) WHERE country IS DISTINCT FROM land
"""

DELIVERY_DRIFT = f"""
WITH {LINES_CTE},
marks AS (
    SELECT batch_id, unnest(['country', 'price_band', 'quantity_band', 'hour', 'fault']) AS attribute, unnest([
        land,
        'from ' || list_max([low FOR low IN [0, 1, 2, 5, 10, 50, 500] IF low <= unit_price]),
        'from ' || list_max([low FOR low IN [1, 2, 6, 12, 25, 100, 1000] IF low <= quantity]),
        hour(sold_at)::VARCHAR,
        fault]) AS value
    FROM parsed
),
uses AS (
    SELECT this AS batch_id, attribute, value, count(*) FILTER (batch_id = this) AS now,
        count(*) FILTER (batch_id < this) AS before
    FROM marks JOIN (SELECT DISTINCT batch_id AS this FROM invoice_lines) ON batch_id <= this
    GROUP BY this, attribute, value
),
shares AS (
    SELECT *, sum(now) OVER delivery AS size, now / size AS p, before / nullif(sum(before) OVER delivery, 0) AS q
    FROM uses WINDOW delivery AS (PARTITION BY batch_id, attribute)
)
SELECT batch_id, attribute, size::BIGINT AS lines, sum(abs(p - q)) / 2 AS distance, distance > 0.15 AS has_drifted,
    first(value ORDER BY q - p, value NULLS LAST) AS rising_value,
    first(q ORDER BY q - p, value NULLS LAST) AS earlier_share, first(p ORDER BY q - p, value NULLS LAST) AS share
FROM shares WHERE q IS NOT NULL GROUP BY batch_id, attribute, size
"""

REPORT_COVERAGE = """
SELECT date_trunc('month', invoice_date)::DATE AS sale_month, count(*) AS transaction_count,
    sum(total_amount) AS total_revenue,
    coalesce(sum(total_amount) FILTER (c.customer_id IS NULL), 0) AS without_customer,
    coalesce(sum(total_amount) FILTER (p.product_id IS NULL), 0) AS without_product,
    coalesce(sum(total_amount) FILTER (k.category_id IS NULL), 0) AS without_category,
    coalesce(sum(total_amount) FILTER (d.date_id IS NULL), 0) AS without_date,
    count(*) FILTER (c.customer_id IS NOT NULL AND k.category_id IS NOT NULL AND d.date_id IS NOT NULL) / count(*)
        AS complete_share
FROM fact_transactions f
LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
LEFT JOIN dim_products p ON p.product_id = f.product_id
LEFT JOIN categories k ON k.category_id = p.category_id
LEFT JOIN dim_dates d ON d.date_id = f.date_id
GROUP BY sale_month
"""
