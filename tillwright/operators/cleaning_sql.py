"""Reference SQL (DuckDB dialect) for the cleaning queries, used to test the Spark jobs.

Each constant is a complete query over the input tables registered as views
by name (``sales_feed``, ``store_regions``, ``feed_lines``).  They restate the
rules in plain SQL, independently of the DataFrame code, so the tests can
compare the two on the sample tables.
"""

from __future__ import annotations

from tillwright.sources.feed import FEED_COLUMNS


def sql_word_case(expr: str) -> str:
    """SQL for word-casing: first character of each letter/digit run upper-cased, rest lower-cased."""
    runs = rf"regexp_extract_all({expr}, '([\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+)')"
    return f"array_to_string(list_transform({runs}, lambda r: upper(r[1]) || lower(r[2:])), '')"


def sql_clean_label(col: str) -> str:
    return sql_word_case(f"trim({col})")


_VALUE_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in FEED_COLUMNS)

# Latest copy per transaction id: received_at, then source_file, then the 36 feed values.
DEDUP_CTE = f"""dedup AS (
    SELECT * EXCLUDE (copy_rank) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY received_at DESC NULLS LAST, source_file DESC NULLS LAST, {_VALUE_ORDER}
        ) AS copy_rank
        FROM sales_feed
    ) WHERE copy_rank = 1
)"""

DEDUP_FEED_SQL = f"WITH {DEDUP_CTE}\nSELECT * FROM dedup"

CANONICAL_REGION_SQL = f"""WITH {DEDUP_CTE}
SELECT d.transaction_id, d.store_id, d.region AS raw_region, r.region_clean AS region
FROM dedup d LEFT JOIN store_regions r ON d.store_id = r.store_id"""

NORMALIZE_TEXT_FIELDS_SQL = f"""WITH {DEDUP_CTE}
SELECT transaction_id,
       {sql_clean_label('customer_segment')} AS customer_segment,
       {sql_clean_label('sales_channel')} AS sales_channel,
       {sql_clean_label('city')} AS city,
       {sql_clean_label('order_status')} AS order_status,
       {sql_clean_label('shipping_method')} AS shipping_method,
       {sql_clean_label('return_flag')} AS return_flag,
       {sql_clean_label('return_reason')} AS return_reason
FROM dedup"""

SQL_PAYMENT = f"""CASE
        WHEN payment_method IS NULL THEN 'Unknown'
        WHEN upper(trim(payment_method)) = 'APPLE PAY' THEN 'Apple Pay'
        WHEN upper(trim(payment_method)) = 'BANK TRANSFER' THEN 'Bank Transfer'
        WHEN upper(trim(payment_method)) = 'CASH' THEN 'Cash'
        WHEN upper(trim(payment_method)) = 'CREDIT CARD' THEN 'Credit Card'
        WHEN upper(trim(payment_method)) = 'PAYPAL' THEN 'PayPal'
        WHEN replace(upper(trim(payment_method)), ' ', '') = 'DEBITCARD' THEN 'Debit Card'
        ELSE {sql_clean_label('payment_method')}
    END"""

NORMALIZE_PAYMENT_SQL = f"""WITH {DEDUP_CTE}
SELECT transaction_id, payment_method AS raw_payment, {SQL_PAYMENT} AS payment_method
FROM dedup"""

PRODUCT_LOOKUP_CTE = f"""product_lookup AS (
    SELECT product_id, product_name,
           {sql_clean_label('product_category')} AS product_category,
           {sql_clean_label('product_subcategory')} AS product_subcategory
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY product_name ASC, product_category ASC NULLS LAST, product_subcategory ASC NULLS LAST
        ) AS pick
        FROM dedup WHERE product_name IS NOT NULL
    ) WHERE pick = 1
)"""

PRODUCT_LOOKUP_SQL = f"WITH {DEDUP_CTE},\n{PRODUCT_LOOKUP_CTE}\nSELECT * FROM product_lookup"

NAME_GENDER_CTE = """name_gender AS (
    SELECT customer_id,
           coalesce(max(customer_name), 'Unknown Customer') AS customer_name,
           coalesce(max(CASE
               WHEN upper(trim(customer_gender)) = 'MALE' THEN 'Male'
               WHEN upper(trim(customer_gender)) = 'FEMALE' THEN 'Female'
               WHEN upper(trim(customer_gender)) IN ('NON BINARY', 'NON-BINARY') THEN 'Non-Binary'
           END), 'Unknown') AS customer_gender
    FROM dedup GROUP BY customer_id
)"""

RESOLVE_NAME_GENDER_SQL = f"WITH {DEDUP_CTE},\n{NAME_GENDER_CTE}\nSELECT * FROM name_gender"

AGE_CANDIDATES_CTE = """age_candidates AS (
    SELECT transaction_id, customer_id,
           CAST(trim(customer_age) AS DECIMAL(9,2)) AS age,
           CAST(strptime(trim(order_date), '%Y-%m-%d') AS DATE) AS order_date,
           CAST(trim(customer_age) AS DECIMAL(9,2)) BETWEEN 18 AND 100 AS is_valid_range,
           count(*) OVER (PARTITION BY customer_id, customer_age) AS freq
    FROM dedup WHERE customer_age IS NOT NULL
)"""

AGE_CANDIDATES_SQL = f"WITH {DEDUP_CTE},\n{AGE_CANDIDATES_CTE}\nSELECT * FROM age_candidates"

RESOLVED_AGE_CTE = """resolved_age AS (
    SELECT customer_id, age FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY is_valid_range DESC, freq DESC, order_date DESC NULLS FIRST, age ASC
        ) AS pick
        FROM age_candidates
    ) WHERE pick = 1
)"""

RESOLVE_CUSTOMER_AGE_SQL = f"WITH {DEDUP_CTE},\n{AGE_CANDIDATES_CTE},\n{RESOLVED_AGE_CTE}\nSELECT * FROM resolved_age"

CUSTOMERS_CTE = """customers AS (
    SELECT n.customer_id, n.customer_name, n.customer_gender, a.age AS customer_age
    FROM name_gender n LEFT JOIN resolved_age a ON n.customer_id IS NOT DISTINCT FROM a.customer_id
)"""

RESOLVE_CUSTOMERS_SQL = (
    f"WITH {DEDUP_CTE},\n{NAME_GENDER_CTE},\n{AGE_CANDIDATES_CTE},\n{RESOLVED_AGE_CTE},\n{CUSTOMERS_CTE}\n"
    "SELECT * FROM customers"
)

TYPED_COLUMNS_SQL = """CAST(strptime(trim(order_date), '%Y-%m-%d') AS DATE) AS order_date,
       strftime(strptime(trim(order_time), '%H:%M:%S'), '%H:%M:%S') AS order_time,
       CAST(trim(order_year) AS INTEGER) AS order_year,
       CAST(trim(quantity) AS INTEGER) AS quantity_raw,
       CAST(trim(unit_price) AS DECIMAL(12,2)) AS unit_price,
       CAST(trim(discount_percentage) AS DECIMAL(6,2)) AS discount_pct_raw,
       CAST(trim(sales_amount) AS DECIMAL(12,2)) AS sales_amount_raw,
       CAST(trim(cost_amount) AS DECIMAL(12,2)) AS cost_amount,
       CAST(trim(profit) AS DECIMAL(12,2)) AS profit_raw,
       CAST(trim(delivery_days) AS DECIMAL(9,2)) AS delivery_days_raw,
       CAST(trim(customer_rating) AS DECIMAL(9,2)) AS customer_rating,
       CAST(round(CAST(trim(inventory_level) AS DECIMAL(38,6))) AS INTEGER) AS inventory_level"""

CAST_FEED_TYPES_SQL = f"WITH {DEDUP_CTE}\nSELECT transaction_id,\n       {TYPED_COLUMNS_SQL}\nFROM dedup"

ATTRIBUTE_VARIANTS_SQL = f"""WITH {DEDUP_CTE},
pairs AS (
    SELECT 'store_id' AS key_column, store_id AS key_value, 'store_name' AS attribute, store_name AS value FROM dedup
    UNION ALL SELECT 'store_id', store_id, 'country', country FROM dedup
    UNION ALL SELECT 'store_id', store_id, 'region', region FROM dedup
    UNION ALL SELECT 'store_id', store_id, 'city', city FROM dedup
    UNION ALL SELECT 'product_id', product_id, 'product_name', product_name FROM dedup
    UNION ALL SELECT 'product_id', product_id, 'product_category', product_category FROM dedup
    UNION ALL SELECT 'product_id', product_id, 'product_subcategory', product_subcategory FROM dedup
    UNION ALL SELECT 'customer_id', customer_id, 'customer_name', customer_name FROM dedup
    UNION ALL SELECT 'customer_id', customer_id, 'customer_gender', customer_gender FROM dedup
    UNION ALL SELECT 'customer_id', customer_id, 'customer_age', customer_age FROM dedup
)
SELECT key_column, key_value, attribute,
       count(DISTINCT value) AS distinct_values,
       list_sort(list(DISTINCT value)) AS values_seen
FROM pairs WHERE value IS NOT NULL
GROUP BY key_column, key_value, attribute
HAVING count(DISTINCT value) > 1"""

LATE_ARRIVAL_REPORT_SQL = """WITH moments AS (
    SELECT try_strptime(trim(order_date), '%Y-%m-%d') AS day,
           coalesce(try_strptime(trim(order_time), '%H:%M:%S'), TIMESTAMP '1900-01-01 00:00:00') AS clock,
           received_at
    FROM sales_feed
), delays AS (
    SELECT strftime(day, '%Y-%m') AS order_month,
           epoch(received_at) - epoch(day + (clock - date_trunc('day', clock))) AS delay_secs
    FROM moments
)
SELECT order_month,
       count(*) AS feed_rows,
       count(*) FILTER (WHERE delay_secs > 48 * 3600) AS late_rows,
       count(*) FILTER (WHERE delay_secs > 2160 * 3600) AS very_late_rows,
       CAST(floor(max(delay_secs) / 3600) AS BIGINT) AS max_delay_hours,
       count(*) FILTER (WHERE delay_secs < 0) AS early_rows
FROM delays GROUP BY order_month"""

QUARANTINE_FEED_CSV_SQL = """WITH counted AS (
    SELECT file_name, line_no,
           len(string_split(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'), ',')) AS n_fields
    FROM feed_lines WHERE line_no > 1
)
SELECT file_name,
       count(*) AS data_lines,
       count(*) FILTER (WHERE n_fields <> 36) AS bad_lines,
       min(line_no) FILTER (WHERE n_fields <> 36) AS first_bad_line
FROM counted GROUP BY file_name
HAVING count(*) FILTER (WHERE n_fields <> 36) > 0"""
