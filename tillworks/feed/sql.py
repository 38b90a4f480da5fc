"""DuckDB reference queries that the tests use to verify the output of the feed jobs."""

from tillworks.functions.sql import rounded_quotient, normalize_name, trim_whitespace

RAW_COLUMNS_SQL = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

# Shared CTEs: all lines with their parsed fields and reject reason, and the loadable subset.
LINES_CTE = f"""
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(invoice_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} ([01]?[0-9]|2[0-3]):[0-5][0-9]')
              AND invoice_date NOT LIKE '%/0000 %' THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS sold_at,
        CASE WHEN regexp_full_match(customer_id, '[0-9]{{1,18}}') THEN try_cast(customer_id AS BIGINT) END AS customer,
        coalesce(starts_with(invoice_no, 'C'), false) AS cancels,
        {trim_whitespace("country")} AS land,
        {normalize_name("description")} AS wording,
        round(unit_price::DECIMAL(24,4), 2) AS price,
        quantity * price AS amount,
        quantity * unit_price::DECIMAL(24,4) AS unrounded_amount,
        coalesce(length(invoice_no) > 50 OR length(stock_code) > 50 OR length(land) > 50
                 OR abs(price) >= 100000000 OR abs(amount) >= 10000000000, false) AS oversized,
        row_number() OVER (PARTITION BY {RAW_COLUMNS_SQL} ORDER BY line_id) AS copy_no,
        CASE WHEN customer_id IS NULL THEN 'null_customer'
             WHEN description IS NULL THEN 'null_description'
             WHEN sold_at IS NULL THEN 'bad_date'
             WHEN customer IS NULL THEN 'bad_customer'
             WHEN cancels THEN 'cancelled'
             WHEN coalesce(quantity, 0) <= 0 OR coalesce(unit_price, 0) <= 0 THEN 'not_positive'
             WHEN quantity > 10000 THEN 'outlier' END AS fault
    FROM invoice_lines
),
judged AS (SELECT *, CASE WHEN copy_no > 1 THEN 'duplicate' ELSE fault END AS reason FROM parsed),
faultless AS (
    SELECT * FROM parsed WHERE fault IS NULL AND invoice_no IS NOT NULL AND stock_code IS NOT NULL AND NOT oversized
),
loadable AS (SELECT * FROM faultless WHERE copy_no = 1)
"""

CLEAN_TRANSACTIONS = f"""
WITH {LINES_CTE}
SELECT line_id, invoice_no, stock_code, wording AS description, quantity, sold_at AS invoice_date, unit_price,
    customer AS customer_id, land AS country, unrounded_amount AS total_amount, year(sold_at) AS year,
    month(sold_at) AS month, day(sold_at) AS day, isodow(sold_at) - 1 AS day_of_week, hour(sold_at) AS hour
FROM judged WHERE reason IS NULL
"""

CLEAN_RETENTION = f"""
WITH {LINES_CTE},
stages(stage_no, stage) AS (
    VALUES (1, 'duplicate'), (2, 'null_customer'), (3, 'null_description'), (4, 'bad_date'),
        (5, 'bad_customer'), (6, 'cancelled'), (7, 'not_positive'), (8, 'outlier')
),
funnel AS (
    SELECT stage_no, stage, count(line_id) AS rows_dropped, (SELECT count(*) FROM invoice_lines) AS lines,
        sum(count(line_id)) OVER (ORDER BY stage_no)::BIGINT AS lost
    FROM stages LEFT JOIN judged ON reason = stage GROUP BY stage_no, stage
)
SELECT stage_no, stage, lines - lost + rows_dropped AS rows_in, rows_dropped, lines - lost AS rows_out,
    {rounded_quotient("100 * (lines - lost)", "lines", 1)} AS retained_pct
FROM funnel
"""

REJECTED_LINES = f"""
WITH {LINES_CTE} SELECT line_id, batch_id, invoice_no, stock_code, reason FROM judged WHERE reason IS NOT NULL
"""

LOAD_CONSTRAINT_REJECTS = f"""
WITH {LINES_CTE},
checked AS (
    SELECT line_id, unnest([
        CASE WHEN invoice_no IS NULL THEN 'invoice_no_null' END,
        CASE WHEN stock_code IS NULL THEN 'stock_code_null' END,
        CASE WHEN length(invoice_no) > 50 THEN 'invoice_no_length' END,
        CASE WHEN length(stock_code) > 50 THEN 'stock_code_length' END,
        CASE WHEN length(land) > 50 THEN 'country_length' END,
        CASE WHEN price >= 100000000 THEN 'price_range' END,
        CASE WHEN amount >= 10000000000 THEN 'amount_range' END]) AS rule, batch_id
    FROM judged WHERE reason IS NULL
)
SELECT * FROM checked WHERE rule IS NOT NULL
"""

FEED_PROFILE = f"""
WITH {LINES_CTE}
SELECT count(*) AS row_count, count(*) FILTER (copy_no > 1) AS duplicate_rows,
    {", ".join(f"count(*) - count({field}) AS null_{field}" for field in RAW_COLUMNS_SQL.split(", "))},
    count(DISTINCT customer_id) AS unique_customers, count(DISTINCT stock_code) AS unique_products,
    count(DISTINCT country) AS unique_countries, min(sold_at) AS first_invoice, max(sold_at) AS last_invoice
FROM parsed
"""

FEED_DUPLICATE_LINES = f"""
SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, invoice_no, stock_code, count(*) AS copies,
    count(DISTINCT batch_id) AS batches
FROM invoice_lines GROUP BY {RAW_COLUMNS_SQL} HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT = f"""
WITH {LINES_CTE}
SELECT batch_id, count(*) AS lines, count(*) - count(sold_at) AS undated_lines,
    count(*) FILTER (received_at > sold_at + INTERVAL 24 HOURS) AS late_lines,
    floor(max(epoch(received_at) - epoch(sold_at)) / 3600)::BIGINT AS max_delay_hours, min(sold_at) AS earliest_invoice,
    count(DISTINCT date_trunc('month', sold_at)) FILTER (sold_at < date_trunc('month', received_at)) AS reopened_months
FROM parsed GROUP BY batch_id
"""
