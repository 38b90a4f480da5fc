"""DuckDB reference queries used in tests to verify the output of the product jobs."""

from tillworks.functions.sql import normalize_name

_PRICED_CTE = (
    "priced AS (FROM fact_transactions WHERE product_id IS NOT NULL AND unit_price > 0)"
)

BASKET_PAIRS = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT invoice_no, product_id FROM fact_transactions WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
    b.baskets AS baskets_b, count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT invoice_no) FROM bought) / (a.baskets * b.baskets) AS lift
FROM bought a JOIN bought b ON a.invoice_no = b.invoice_no AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 5
"""

TOP_PRODUCTS_PER_COUNTRY = """
WITH sales AS (
    SELECT country, year(invoice_date) AS year, product_id, stock_code, description AS product_name,
        sum(total_amount) AS total_revenue, sum(quantity)::BIGINT AS total_quantity
    FROM fact_transactions JOIN dim_customers USING (customer_id) JOIN dim_products USING (product_id) GROUP BY ALL
)
SELECT country, year, row_number() OVER ranking AS position, * EXCLUDE (country, year)
FROM sales WINDOW ranking AS (PARTITION BY country, year ORDER BY total_revenue DESC, product_id)
QUALIFY row_number() OVER ranking <= 10
"""

PRODUCT_ABC_CLASSES = """
WITH earners AS (
    SELECT product_id, sum(total_amount) AS revenue FROM fact_transactions WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(revenue) OVER ranking AS running, sum(revenue) OVER () AS total
    FROM earners WINDOW ranking AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position, running / total AS cumulative_share,
    CASE WHEN 100 * (running - revenue) < 80 * total THEN 'A' WHEN 100 * (running - revenue) < 95 * total THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
"""

PRODUCT_PRICE_HISTORY = f"""
WITH {_PRICED_CTE},
daily AS (
    SELECT product_id, invoice_date::DATE AS d, unit_price FROM priced GROUP BY product_id, d, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, d ORDER BY count(*) DESC, unit_price) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY d)
        - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY d) AS run
    FROM daily
)
SELECT product_id, min(d) AS valid_from, lead(min(d)) OVER (PARTITION BY product_id ORDER BY min(d)) AS valid_to,
    unit_price, count(*) AS sale_days
FROM runs GROUP BY product_id, unit_price, run
"""

PRICE_ELASTICITY = f"""
WITH {_PRICED_CTE}, logs AS (SELECT product_id, ln(quantity) AS y, ln(unit_price) AS x FROM priced WHERE quantity > 0)
SELECT product_id, count(*) AS points, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept,
    CASE WHEN count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM logs GROUP BY product_id HAVING count(*) >= 30 AND count(DISTINCT x) > 1
"""

PRODUCT_IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT stock_code, {normalize_name("description")} AS wording
    FROM invoice_lines WHERE stock_code IS NOT NULL AND unit_price > 0 AND wording <> ''
),
links AS (SELECT DISTINCT a.stock_code AS one, b.stock_code AS other FROM uses a JOIN uses b USING (wording)),
reach(stock_code, other) AS (
    FROM links UNION SELECT reach.stock_code, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY stock_code
"""

PRODUCT_SALES_LEDGER = """
SELECT product_id, invoice_date::DATE AS sale_date,
    count(*) AS transaction_count, sum(quantity) AS total_quantity, sum(total_amount) AS total_revenue,
    sum(count(*)) OVER so_far AS running_count, sum(sum(quantity)) OVER so_far AS running_quantity,
    sum(sum(total_amount)) OVER so_far AS running_revenue
FROM fact_transactions WHERE product_id IS NOT NULL GROUP BY product_id, sale_date
WINDOW so_far AS (PARTITION BY product_id ORDER BY sale_date)
"""
