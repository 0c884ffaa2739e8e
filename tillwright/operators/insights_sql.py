"""Reference SQL (DuckDB dialect) for the analyses and audits whose results SQL states exactly.

Built on the star schema's reference CTEs; rounding as in :mod:`reports_sql`.
"""

from __future__ import annotations

from tillwright.operators.reports_sql import RFM_CTES, STAR_CTES, sql_div, sql_mean, sql_money, sql_pct

PROMO_SEASON_MARGIN_SQL = f"""WITH {STAR_CTES},
orders AS (
    SELECT d.year, CASE WHEN d.month = 10 THEN 'base' ELSE 'promo' END AS period, f.customer_id, f.date_key,
           sum(f.sales_amount) AS rev, sum(f.profit) AS prof,
           sum(f.discount_percentage) AS disc_sum, count(f.discount_percentage) AS disc_n,
           bool_or(f.discount_percentage >= 20) AS deep
    FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
    WHERE f.is_net_revenue AND d.month IN (10, 11, 12)
    GROUP BY 1, 2, 3, 4
), per_year AS (
    SELECT year,
           sum(rev) FILTER (WHERE period = 'base') AS b_rev, sum(prof) FILTER (WHERE period = 'base') AS b_prof,
           sum(disc_sum) FILTER (WHERE period = 'base') AS b_ds, sum(disc_n) FILTER (WHERE period = 'base') AS b_dn,
           count(*) FILTER (WHERE period = 'base') AS b_orders,
           count(*) FILTER (WHERE period = 'base' AND deep) AS b_deep,
           sum(rev) FILTER (WHERE period = 'promo') AS p_rev, sum(prof) FILTER (WHERE period = 'promo') AS p_prof,
           sum(disc_sum) FILTER (WHERE period = 'promo') AS p_ds, sum(disc_n) FILTER (WHERE period = 'promo') AS p_dn,
           count(*) FILTER (WHERE period = 'promo') AS p_orders,
           count(*) FILTER (WHERE period = 'promo' AND deep) AS p_deep
    FROM orders GROUP BY year
)
SELECT CAST(year AS INTEGER) AS year,
       {sql_pct('b_prof', 'b_rev')} AS base_margin_pct, {sql_pct('p_prof', 'p_rev')} AS promo_margin_pct,
       {sql_div('b_ds', 'b_dn')} AS base_avg_discount_pct, {sql_div('p_ds', 'p_dn')} AS promo_avg_discount_pct,
       {sql_pct('b_deep', 'b_orders')} AS base_deep_order_pct, {sql_pct('p_deep', 'p_orders')} AS promo_deep_order_pct,
       {sql_div('b_prof', '1')} AS base_monthly_profit, {sql_div('p_prof', '2')} AS promo_monthly_profit,
       {sql_pct('p_prof / 2 - b_prof', 'b_prof')} AS profit_change_pct
FROM per_year"""

CHANNEL_REGION_PROFIT_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT s.country, s.region, f.sales_channel, count(*) AS transactions, sum(f.sales_amount) AS r, sum(f.profit) AS p
    FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
    WHERE f.is_net_revenue GROUP BY 1, 2, 3
)
SELECT country, region, sales_channel, transactions, {sql_money('r')} AS net_revenue, {sql_money('p')} AS net_profit,
       {sql_pct('p', 'r')} AS profit_margin_pct,
       rank() OVER (ORDER BY p DESC NULLS FIRST) AS profit_rank,
       rank() OVER (PARTITION BY country, region ORDER BY p DESC NULLS FIRST) AS channel_rank_in_region
FROM grouped"""

INVENTORY_VS_DISCOUNT_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT CASE WHEN inventory_level IS NULL THEN 'Unknown' WHEN inventory_level < 50 THEN '0-49'
                WHEN inventory_level < 100 THEN '50-99' WHEN inventory_level < 200 THEN '100-199' ELSE '200+' END
               AS stock_band,
           discount_percentage, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units_sold,
           {sql_mean('quantity')} AS avg_units_per_txn, sum(sales_amount) AS r, sum(profit) AS p
    FROM fact_sales WHERE is_net_revenue GROUP BY 1, 2
)
SELECT stock_band, discount_percentage, transactions, units_sold, avg_units_per_txn,
       {sql_money('r')} AS net_revenue, {sql_money('p')} AS net_profit, {sql_pct('p', 'r')} AS profit_margin_pct
FROM grouped"""

MARGIN_GUARDRAIL_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT promotion_code, count(*) AS transactions,
           count(*) FILTER (WHERE profit * 100 < sales_amount * 16) AS below_floor_txns,
           sum(sales_amount) AS r, sum(profit) AS p
    FROM fact_sales WHERE is_net_revenue GROUP BY promotion_code
)
SELECT promotion_code, transactions, below_floor_txns, {sql_pct('below_floor_txns', 'transactions')} AS below_floor_pct,
       {sql_money('r')} AS net_revenue, {sql_money('p')} AS net_profit, {sql_pct('p', 'r')} AS profit_margin_pct
FROM grouped"""

ORDER_ID_AUDIT_SQL = f"""WITH {STAR_CTES},
per_id AS (
    SELECT order_id, count(*) AS n, count(DISTINCT customer_id) > 1 OR count(DISTINCT date_key) > 1 AS spanning
    FROM fact_sales WHERE order_id IS NOT NULL GROUP BY order_id
), ids AS (
    SELECT count(*) AS order_ids, count(*) FILTER (WHERE spanning) AS spanning_order_ids,
           CAST(coalesce(sum(n) FILTER (WHERE spanning), 0) AS BIGINT) AS rows_affected
    FROM per_id
), net AS (
    SELECT sum(sales_amount) AS r, count(DISTINCT order_id) AS by_id,
           count(DISTINCT (customer_id, date_key)) AS by_day
    FROM fact_sales WHERE is_net_revenue
)
SELECT order_ids, spanning_order_ids, rows_affected, {sql_money('r')} AS net_revenue,
       by_id AS orders_by_order_id, by_day AS orders_by_customer_day,
       {sql_div('r', 'by_id')} AS aov_by_order_id, {sql_div('r', 'by_day')} AS aov_by_customer_day
FROM ids CROSS JOIN net"""

CUSTOMER_LIFECYCLE_SQL = f"""WITH {STAR_CTES}
SELECT transaction_id, customer_id, date_key, first_date_key,
       CASE WHEN date_key IS NULL THEN NULL WHEN date_key = first_date_key THEN 'New'
            WHEN date_key > first_date_key THEN 'Returning' END AS lifecycle
FROM (SELECT *, min(date_key) OVER (PARTITION BY customer_id) AS first_date_key FROM fact_sales)"""

HOURLY_SALES_PROFILE_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT d.weekday_num, CAST(substr(f.order_time, 1, 2) AS INTEGER) AS order_hour, count(*) AS transactions,
           count(DISTINCT (f.customer_id, f.date_key)) AS orders, sum(f.sales_amount) AS r, sum(f.profit) AS p
    FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
    WHERE f.is_net_revenue GROUP BY 1, 2
)
SELECT weekday_num, order_hour, transactions, orders, {sql_money('r')} AS net_revenue, {sql_money('p')} AS net_profit,
       {sql_pct('r', 'sum(r) OVER ()')} AS share_of_revenue_pct
FROM grouped"""

SALES_REP_PERFORMANCE_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT store_id, sales_representative, count(*) AS transactions,
           count(DISTINCT (customer_id, date_key)) AS orders, sum(sales_amount) AS r, sum(profit) AS p,
           {sql_mean('discount_percentage')} AS avg_discount_pct, {sql_mean('customer_rating')} AS avg_rating
    FROM fact_sales WHERE is_net_revenue GROUP BY 1, 2
)
SELECT store_id, sales_representative, transactions, orders, {sql_money('r')} AS net_revenue,
       {sql_money('p')} AS net_profit, {sql_pct('p', 'r')} AS profit_margin_pct, avg_discount_pct, avg_rating,
       rank() OVER (PARTITION BY store_id ORDER BY r DESC NULLS FIRST) AS rank_in_store
FROM grouped"""

PROMOTION_CODE_PERFORMANCE_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT d.year, f.promotion_code, count(*) AS transactions, count(DISTINCT f.customer_id) AS customers,
           CAST(sum(f.quantity) AS BIGINT) AS units_sold, sum(f.sales_amount) AS r, sum(f.profit) AS p,
           {sql_mean('f.discount_percentage')} AS avg_discount_pct,
           count(*) FILTER (WHERE TRY_CAST(nullif(regexp_extract(f.promotion_code, '(\\d+)$', 1), '') AS DECIMAL(38,2))
                                  <> f.discount_percentage) AS tier_mismatch_txns
    FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
    WHERE f.is_net_revenue GROUP BY 1, 2
)
SELECT year, promotion_code, transactions, customers, units_sold, {sql_money('r')} AS net_revenue,
       {sql_money('p')} AS net_profit, {sql_pct('p', 'r')} AS profit_margin_pct, avg_discount_pct, tier_mismatch_txns
FROM grouped"""

RETURN_REASON_BREAKDOWN_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT p.product_category, f.return_reason, count(*) AS returns, sum(f.sales_amount) AS r
    FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
    WHERE f.is_returned AND NOT f.is_cancelled GROUP BY 1, 2
)
SELECT product_category, return_reason, returns, {sql_money('r')} AS returned_revenue,
       {sql_pct('returns', 'sum(returns) OVER (PARTITION BY product_category)')} AS share_of_category_pct
FROM grouped"""

BASKET_SIZE_PROFILE_SQL = f"""WITH {STAR_CTES},
baskets AS (
    SELECT customer_id, date_key, count(*) AS basket_lines, sum(quantity) AS units, sum(sales_amount) AS v
    FROM fact_sales WHERE is_net_revenue GROUP BY 1, 2
), grouped AS (
    SELECT basket_lines, count(*) AS orders, {sql_mean('units')} AS avg_units_per_order,
           {sql_mean('v')} AS avg_order_value, sum(v) AS r
    FROM baskets GROUP BY basket_lines
)
SELECT basket_lines, orders, avg_units_per_order, avg_order_value,
       {sql_pct('orders', 'sum(orders) OVER ()')} AS share_of_orders_pct, {sql_money('r')} AS net_revenue
FROM grouped"""

SEGMENT_DEMOGRAPHICS_SQL = f"""WITH {STAR_CTES},
buying AS (
    SELECT customer_id, sum(sales_amount) AS r, sum(profit) AS p FROM fact_sales WHERE is_net_revenue GROUP BY 1
), grouped AS (
    SELECT c.latest_segment, c.age_band, c.customer_gender, count(*) AS customers,
           count(b.customer_id) AS buying_customers, sum(b.r) AS r, sum(b.p) AS p
    FROM dim_customer c LEFT JOIN buying b ON c.customer_id = b.customer_id
    GROUP BY 1, 2, 3
)
SELECT latest_segment, age_band, customer_gender, customers, buying_customers,
       {sql_money('coalesce(r, 0)')} AS net_revenue, {sql_money('coalesce(p, 0)')} AS net_profit,
       {sql_div('r', 'buying_customers')} AS revenue_per_buying_customer
FROM grouped"""

PAYMENT_REVENUE_SHARE_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT payment_method, count(*) AS transactions, sum(sales_amount) AS r
    FROM fact_sales WHERE is_net_revenue GROUP BY 1
)
SELECT payment_method, transactions, {sql_pct('transactions', 'sum(transactions) OVER ()')} AS pct_of_transactions,
       {sql_money('r')} AS net_revenue, {sql_pct('r', 'sum(r) OVER ()')} AS revenue_share_pct,
       {sql_div('r', 'transactions')} AS avg_transaction_value
FROM grouped"""

PRODUCT_MARGIN_VOLUME_RANK_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT p.product_id, p.product_name, p.product_category, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
           sum(f.sales_amount) AS r, sum(f.profit) AS pr
    FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
    WHERE f.is_net_revenue GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, {sql_div('pr * 100', 'r', 12)} AS margin FROM grouped
)
SELECT product_id, product_name, product_category, units_sold, {sql_money('r')} AS net_revenue,
       {sql_money('pr')} AS net_profit, {sql_pct('pr', 'r')} AS profit_margin_pct,
       rank() OVER (ORDER BY margin DESC NULLS LAST) AS margin_rank,
       rank() OVER (ORDER BY units_sold DESC NULLS LAST) AS volume_rank,
       rank() OVER (PARTITION BY product_category ORDER BY margin DESC NULLS LAST) AS margin_rank_in_category,
       rank() OVER (PARTITION BY product_category ORDER BY units_sold DESC NULLS LAST) AS volume_rank_in_category
FROM ranked"""

LEAKAGE_BY_CAUSE_SQL = f"""WITH {STAR_CTES},
causes AS (
    SELECT 'quantity_recovered' AS cause, 1 AS k, is_bad_qty AND quantity_clean IS DISTINCT FROM quantity_raw AS hit, * FROM financial
    UNION ALL SELECT 'discount_recovered', 2, is_bad_disc AND discount_pct_clean IS DISTINCT FROM discount_pct_raw, * FROM financial
    UNION ALL SELECT 'sales_recomputed', 3, sales_amount_clean IS DISTINCT FROM sales_amount_raw, * FROM financial
    UNION ALL SELECT 'profit_recomputed', 4, profit_clean IS DISTINCT FROM profit_raw, * FROM financial
    UNION ALL SELECT 'unresolved', 5, is_unresolved_amount, * FROM financial
)
SELECT cause, count(*) FILTER (WHERE hit) AS rows_affected,
       {sql_money('coalesce(sum(sales_amount_clean - sales_amount_raw) FILTER (WHERE hit), 0)')} AS sales_change,
       {sql_money('coalesce(sum(profit_clean - profit_raw) FILTER (WHERE hit), 0)')} AS profit_change
FROM causes GROUP BY cause, k"""

MISSING_CORE_FIELDS_SQL = f"""WITH {STAR_CTES}
SELECT count(*) FILTER (WHERE customer_name IS NULL OR region IS NULL OR product_category IS NULL
                        OR payment_method IS NULL OR order_status IS NULL) AS rows_missing_core_fields
FROM sales_clean"""

REVENUE_IMPACT_SQL = f"""WITH {STAR_CTES}
SELECT count(*) AS rows_changed,
       CAST(round(sum(sales_amount_clean) - sum(sales_amount_raw), 2) AS DECIMAL(38,2)) AS net_revenue_impact
FROM financial WHERE transaction_id IS NOT NULL AND sales_amount_clean <> sales_amount_raw"""

VALIDATE_CLEAN_SALES_SQL = f"""WITH {STAR_CTES}
SELECT (SELECT count(*) FROM dedup) AS deduped_count, count(*) AS clean_count,
       (SELECT count(*) FROM dedup) - count(*) AS dropped_rows,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_tx_id,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_cust_id,
       count(*) FILTER (WHERE product_id IS NULL) AS null_prod_id,
       count(*) FILTER (WHERE store_id IS NULL) AS null_store_id,
       count(*) FILTER (WHERE order_date IS NULL) AS null_dates,
       count(*) FILTER (WHERE delivery_days IS NULL) AS null_delivery_days,
       count(*) FILTER (WHERE sales_amount IS NULL OR profit IS NULL) AS null_financials,
       count(*) FILTER (WHERE quantity <= 0) AS invalid_quantity_remaining,
       count(*) FILTER (WHERE discount_percentage NOT IN (0, 5, 10, 15, 20, 25, 30)) AS invalid_discounts_remaining,
       count(*) FILTER (WHERE abs(sales_amount - cost_amount - profit) > 0.05 AND NOT is_unresolved_amount)
           AS broken_pnl_reconciliations
FROM sales_clean"""

ORPHAN_FOREIGN_KEYS_SQL = f"""WITH {STAR_CTES}
SELECT 'date_key' AS fk_column, 'dim_date' AS dimension,
       count(*) FILTER (WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)) AS orphan_rows
FROM fact_sales f
UNION ALL
SELECT 'customer_id', 'dim_customer',
       count(*) FILTER (WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id))
FROM fact_sales f
UNION ALL
SELECT 'product_id', 'dim_product',
       count(*) FILTER (WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id))
FROM fact_sales f
UNION ALL
SELECT 'store_id', 'dim_store',
       count(*) FILTER (WHERE f.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_id = f.store_id))
FROM fact_sales f"""

DUPLICATE_KEY_REPORT_SQL = f"""WITH {STAR_CTES},
keys AS (
    SELECT 'dim_date' AS table_name, 'date_key' AS key_column, CAST(date_key AS VARCHAR) AS key_value FROM dim_date
    UNION ALL SELECT 'dim_date', 'full_date', CAST(full_date AS VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_store', 'store_id', store_id FROM dim_store
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM dim_product
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id FROM dim_customer
    UNION ALL SELECT 'fact_sales', 'transaction_id', transaction_id FROM fact_sales
)
SELECT table_name, key_column, key_value, count(*) AS occurrences
FROM keys GROUP BY 1, 2, 3 HAVING key_value IS NULL OR count(*) > 1"""

STORE_DAILY_REVENUE_SQL = f"""WITH {STAR_CTES}
SELECT order_date, store_id, count(*) AS transactions, {sql_money('sum(sales_amount)')} AS net_revenue,
       {sql_money('sum(profit)')} AS net_profit
FROM sales_clean WHERE is_net_revenue GROUP BY order_date, store_id"""

ORDER_VALUE_BANDS_SQL = f"""WITH {STAR_CTES},
orders AS (
    SELECT customer_id, date_key, count(*) AS lines, sum(sales_amount) AS v, sum(profit) AS p,
           sum(discount_percentage) AS ds, count(discount_percentage) AS dn
    FROM fact_sales WHERE is_net_revenue GROUP BY 1, 2
), grouped AS (
    SELECT CASE WHEN v IS NULL THEN 'Unknown' WHEN v < 50 THEN '0-50' WHEN v < 100 THEN '50-100'
                WHEN v < 200 THEN '100-200' WHEN v < 500 THEN '200-500' ELSE '500+' END AS value_band,
           count(*) AS orders, CAST(sum(lines) AS BIGINT) AS lines, sum(v) AS r, sum(p) AS p,
           sum(ds) AS ds, sum(dn) AS dn
    FROM orders GROUP BY 1
)
SELECT value_band, orders, lines, {sql_money('r')} AS net_revenue, {sql_div('r', 'orders')} AS avg_order_value,
       {sql_pct('p', 'r')} AS profit_margin_pct, {sql_div('ds', 'dn')} AS avg_discount_pct,
       {sql_pct('orders', 'sum(orders) OVER ()')} AS share_of_orders_pct
FROM grouped"""

NOT_NULL_VIOLATIONS_SQL = f"""WITH {STAR_CTES}
SELECT 'dim_date' AS table_name, c.column_name, c.violations FROM (
    SELECT unnest(['date_key', 'full_date', 'year', 'quarter', 'month', 'month_name', 'year_month', 'month_start',
                   'iso_week', 'day_of_month', 'weekday_num', 'weekday_name', 'is_weekend']) AS column_name,
           unnest([count(*) FILTER (WHERE date_key IS NULL), count(*) FILTER (WHERE full_date IS NULL),
                   count(*) FILTER (WHERE year IS NULL), count(*) FILTER (WHERE quarter IS NULL),
                   count(*) FILTER (WHERE month IS NULL), count(*) FILTER (WHERE month_name IS NULL),
                   count(*) FILTER (WHERE year_month IS NULL), count(*) FILTER (WHERE month_start IS NULL),
                   count(*) FILTER (WHERE iso_week IS NULL), count(*) FILTER (WHERE day_of_month IS NULL),
                   count(*) FILTER (WHERE weekday_num IS NULL), count(*) FILTER (WHERE weekday_name IS NULL),
                   count(*) FILTER (WHERE is_weekend IS NULL)]) AS violations
    FROM dim_date) c
UNION ALL SELECT 'dim_store', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM dim_store
UNION ALL SELECT 'dim_product', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dim_product
UNION ALL SELECT 'dim_customer', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customer
UNION ALL SELECT 'fact_sales', c.column_name, c.violations FROM (
    SELECT unnest(['transaction_id', 'order_id', 'date_key', 'customer_id', 'product_id', 'store_id',
                   'is_unresolved_amount', 'is_cancelled', 'is_returned', 'status_return_mismatch',
                   'is_net_revenue']) AS column_name,
           unnest([count(*) FILTER (WHERE transaction_id IS NULL), count(*) FILTER (WHERE order_id IS NULL),
                   count(*) FILTER (WHERE date_key IS NULL), count(*) FILTER (WHERE customer_id IS NULL),
                   count(*) FILTER (WHERE product_id IS NULL), count(*) FILTER (WHERE store_id IS NULL),
                   count(*) FILTER (WHERE is_unresolved_amount IS NULL), count(*) FILTER (WHERE is_cancelled IS NULL),
                   count(*) FILTER (WHERE is_returned IS NULL),
                   count(*) FILTER (WHERE status_return_mismatch IS NULL),
                   count(*) FILTER (WHERE is_net_revenue IS NULL)]) AS violations
    FROM fact_sales) c"""

RECONCILE_WAREHOUSE_SQL = f"""WITH {STAR_CTES},
expected AS (
    SELECT count(*) FILTER (WHERE is_cancelled) AS cancelled, count(*) FILTER (WHERE status_return_mismatch) AS mismatches
    FROM sales_clean
), sides AS (
    SELECT (SELECT count(*) FROM sales_clean) AS clean_rows, (SELECT count(*) FROM fact_sales) AS fact_rows,
           (SELECT sum(sales_amount) FILTER (WHERE is_net_revenue) FROM sales_clean) AS clean_net,
           (SELECT sum(sales_amount) FILTER (WHERE is_net_revenue) FROM fact_sales) AS fact_net,
           (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key))
               AS orphans,
           (SELECT count(*) FILTER (WHERE is_cancelled) FROM fact_sales) AS cancelled,
           (SELECT count(*) FILTER (WHERE status_return_mismatch) FROM fact_sales) AS mismatches
)
SELECT 'row count matches sales_clean' AS check_name, clean_rows = fact_rows AS passed FROM sides
UNION ALL SELECT 'net revenue matches sales_clean',
       CASE WHEN clean_net IS NULL AND fact_net IS NULL THEN NULL ELSE clean_net IS NOT DISTINCT FROM fact_net END FROM sides
UNION ALL SELECT 'no orphan dates', orphans = 0 FROM sides
UNION ALL SELECT 'cancelled rows = ' || e.cancelled, s.cancelled = e.cancelled FROM sides s, expected e
UNION ALL SELECT 'status/return mismatches = ' || e.mismatches, s.mismatches = e.mismatches FROM sides s, expected e"""

REFRESH_WAREHOUSE_SQL = RECONCILE_WAREHOUSE_SQL

BUILD_STAR_SCHEMA_SQL = f"""WITH {STAR_CTES}
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

REPEAT_BUYER_MIX_SQL = f"""WITH {RFM_CTES},
buyer_totals AS (
    SELECT customer_id, sum(sales_amount) AS r, sum(profit) AS p,
           sum(discount_percentage) AS ds, count(discount_percentage) AS dn
    FROM fact_sales WHERE is_net_revenue GROUP BY customer_id
), grouped AS (
    SELECT f.rfm_segment, CASE WHEN f.frequency >= 2 THEN 'Repeat' ELSE 'One-time' END AS buyer_type,
           count(*) AS customers, sum(c.r) AS r, sum(c.p) AS p, sum(c.ds) AS ds, sum(c.dn) AS dn
    FROM rfm f LEFT JOIN buyer_totals c ON f.customer_id = c.customer_id
    GROUP BY 1, 2
)
SELECT rfm_segment, buyer_type, customers,
       {sql_pct('customers', 'sum(customers) OVER (PARTITION BY rfm_segment)')} AS share_of_segment_pct,
       {sql_money('r')} AS net_revenue, {sql_money('p')} AS net_profit, {sql_pct('p', 'r')} AS profit_margin_pct,
       {sql_div('ds', 'dn')} AS avg_discount_pct
FROM grouped"""

RFM_DISCOUNT_TARGETING_SQL = f"""WITH {RFM_CTES},
buyer_totals AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE discount_percentage >= 20) AS deep,
           sum(discount_percentage) AS ds, count(discount_percentage) AS dn,
           sum(sales_amount) AS r, sum(profit) AS p,
           sum(sales_amount) FILTER (WHERE discount_percentage >= 20) AS dr,
           sum(profit) FILTER (WHERE discount_percentage >= 20) AS dp
    FROM fact_sales WHERE is_net_revenue GROUP BY customer_id
), grouped AS (
    SELECT f.rfm_segment, count(*) AS customers, sum(c.n) AS transactions, sum(c.deep) AS deep_discount_txns,
           sum(c.ds) AS ds, sum(c.dn) AS dn, sum(c.r) AS r, sum(c.p) AS p, sum(c.dr) AS dr, sum(c.dp) AS dp
    FROM rfm f JOIN buyer_totals c ON f.customer_id = c.customer_id
    GROUP BY 1
)
SELECT rfm_segment, customers, CAST(transactions AS BIGINT) AS transactions,
       CAST(deep_discount_txns AS BIGINT) AS deep_discount_txns,
       {sql_pct('deep_discount_txns', 'transactions')} AS deep_discount_pct, {sql_div('ds', 'dn')} AS avg_discount_pct,
       {sql_money('r')} AS net_revenue, {sql_pct('p', 'r')} AS profit_margin_pct,
       {sql_pct('dp', 'dr')} AS deep_discount_margin_pct
FROM grouped"""

# Reachability closure over customers sharing an order id; quadratic per component, fine for testing.
ORDER_CUSTOMER_COMPONENTS_SQL = f"""WITH RECURSIVE {STAR_CTES},
pairs AS (
    SELECT DISTINCT order_id, customer_id FROM fact_sales WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
), shared AS (
    SELECT order_id, customer_id FROM pairs
    WHERE order_id IN (SELECT order_id FROM pairs GROUP BY order_id HAVING count(*) > 1)
), edges AS (
    SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM shared a JOIN shared b ON a.order_id = b.order_id
), reach(customer_id, other) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.customer_id, e.dst FROM reach r JOIN edges e ON r.other = e.src
), components AS (
    SELECT customer_id, min(other) AS component_id FROM reach GROUP BY customer_id
), sizes AS (
    SELECT component_id, count(*) AS component_size FROM components GROUP BY component_id
), orders AS (
    SELECT c.component_id, count(DISTINCT s.order_id) AS shared_order_ids
    FROM shared s JOIN components c ON s.customer_id = c.customer_id GROUP BY c.component_id
)
SELECT c.customer_id, c.component_id, s.component_size, o.shared_order_ids
FROM components c JOIN sizes s ON c.component_id = s.component_id JOIN orders o ON c.component_id = o.component_id"""

# The fifteen audit counts (rule_no, step, rows_affected); the run time and rule wording are left out.
DATA_QUALITY_COUNTS_SQL = f"""WITH {STAR_CTES},
ages AS (SELECT customer_id FROM age_candidates GROUP BY customer_id HAVING count(DISTINCT age) > 1)
SELECT * FROM (VALUES
    (1, '1. Dedup', (SELECT count(*) FROM sales_feed) - (SELECT count(*) FROM dedup)),
    (2, '2. Reference', (SELECT count(*) FROM dedup WHERE product_name IS NULL)),
    (3, '2. Reference', (SELECT count(*) FROM name_gender WHERE customer_name = 'Unknown Customer')),
    (4, '2. Reference', (SELECT count(*) FROM name_gender WHERE customer_gender = 'Unknown')),
    (5, '2. Reference', (SELECT count(*) FROM ages)),
    (6, '3. Geography', (SELECT count(*) FROM dedup WHERE region IN ('N. Varos', 'West March', 'ILE-SOREL', 'inner fenn'))),
    (7, '3. Text', (SELECT count(*) FROM dedup WHERE payment_method IN ('credit card', 'paypal', 'DebitCard', 'Bank transfer'))),
    (8, '4. Financial', (SELECT count(*) FROM financial WHERE is_bad_qty)),
    (9, '4. Financial', (SELECT count(*) FROM financial WHERE is_bad_disc)),
    (10, '4. Financial', (SELECT count(*) FROM financial WHERE sales_amount_clean <> sales_amount_raw AND NOT is_unresolved_amount)),
    (11, '4. Financial', (SELECT count(*) FROM financial WHERE profit_clean <> profit_raw)),
    (12, '4. Financial', (SELECT count(*) FROM financial WHERE is_unresolved_amount)),
    (13, '5. Delivery', (SELECT count(*) FROM financial WHERE delivery_days_raw IS NULL)),
    (14, '6. Business rule', (SELECT count(*) FROM sales_clean WHERE is_cancelled)),
    (15, '6. Business rule', (SELECT count(*) FROM sales_clean WHERE status_return_mismatch))
) AS t(rule_no, step, rows_affected)"""
