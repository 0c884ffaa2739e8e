"""Reference SQL (DuckDB dialect) for the star schema and the nine reports.

Built on the cleaning job's reference CTEs.  Ratios and averages are rounded
once, halves away from zero, on exact integers: a decimal is brought to 6
places and its digits read as an integer, so no step goes through a double.
"""

from __future__ import annotations

from tillwright.plans.clean_sql import MERGED_CLEAN_CTES, SALES_CLEAN_CTES, sql_round_div


def sql_unscaled(expr: str) -> str:
    """A decimal expression times 10**6 as an exact HUGEINT (its 6-place digits without the point)."""
    return f"CAST(replace(CAST(CAST(({expr}) AS DECIMAL(38,6)) AS VARCHAR), '.', '') AS HUGEINT)"


def sql_div(num: str, den: str, places: int = 2) -> str:
    """num / den rounded to ``places`` decimals, halves away from zero; NULL for a zero denominator."""
    scaled = sql_round_div(f"{sql_unscaled(num)} * {10**places}", sql_unscaled(den))
    return f"CAST(CAST({scaled} AS DECIMAL(38,0)) / {10**places} AS DECIMAL(38,{places}))"


def sql_pct(num: str, den: str) -> str:
    return sql_div(f"({num}) * 100", den)


def sql_money(expr: str, places: int = 2) -> str:
    return f"CAST(round(CAST(({expr}) AS DECIMAL(38,6)), {places}) AS DECIMAL(38,{places}))"


def sql_mean(col: str) -> str:
    return sql_div(f"sum(CAST({col} AS DECIMAL(38,6)))", f"count({col})")


def _mode_cte(table: str, key: str, col: str, value: str | None = None) -> str:
    value = value or col
    return f"""mode_{table}_{col} AS (
    SELECT {key}, v AS {col} FROM (
        SELECT {key}, v, row_number() OVER (PARTITION BY {key} ORDER BY n DESC, v ASC) AS pick
        FROM (SELECT {key}, {value} AS v, count(*) AS n FROM sales_clean WHERE {value} IS NOT NULL GROUP BY {key}, v)
    ) WHERE pick = 1
)"""


def _dimension(table: str, key: str, cols: list[tuple[str, str | None]]) -> str:
    ctes = [_mode_cte(table, key, col, value) for col, value in cols]
    joins = " ".join(
        f"LEFT JOIN mode_{table}_{col} ON k.{key} IS NOT DISTINCT FROM mode_{table}_{col}.{key}" for col, _ in cols
    )
    picks = ", ".join(f"mode_{table}_{col}.{col}" for col, _ in cols)
    body = f"""{table} AS (
    SELECT k.{key}, {picks} FROM (SELECT DISTINCT {key} FROM sales_clean) k {joins}
)"""
    return ",\n".join(ctes + [body])


_CITY = "array_to_string(list_transform(regexp_extract_all(trim(city), '([\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+)'), lambda r: upper(r[1]) || lower(r[2:])), '')"

def star_ctes(clean_ctes: str) -> str:
    """The star schema's CTEs on top of a CTE chain ending in ``sales_clean``."""
    return ",\n".join([clean_ctes, *_STAR_PARTS])


_STAR_PARTS = [
        """dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
           CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, strftime(d, '%Y-%m') AS year_month,
           CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(weekofyear(d) AS INTEGER) AS iso_week,
           CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS weekday_num,
           dayname(d) AS weekday_name, isodow(d) >= 6 AS is_weekend
    FROM (SELECT unnest(generate_series(
              date_trunc('year', min(order_date)),
              date_trunc('year', max(order_date)) + INTERVAL 1 YEAR - INTERVAL 1 DAY,
              INTERVAL 1 DAY)) AS d
          FROM sales_clean HAVING min(order_date) IS NOT NULL)
)""",
        _dimension("dim_store", "store_id", [("store_name", None), ("country", None), ("region", None), ("city", _CITY)]),
        _dimension(
            "dim_product", "product_id", [("product_name", None), ("product_category", None), ("product_subcategory", None)]
        ),
        """dim_customer AS (
    SELECT customer_id, customer_name, customer_gender, customer_age,
           CASE WHEN customer_age IS NULL THEN 'Unknown' WHEN customer_age < 25 THEN '18-24'
                WHEN customer_age < 35 THEN '25-34' WHEN customer_age < 45 THEN '35-44'
                WHEN customer_age < 55 THEN '45-54' WHEN customer_age < 65 THEN '55-64' ELSE '65+' END AS age_band,
           customer_segment AS latest_segment
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY order_date DESC NULLS FIRST, order_time DESC NULLS FIRST, transaction_id DESC NULLS LAST
        ) AS pick FROM sales_clean
    ) WHERE pick = 1
)""",
        """fact_sales AS (
    SELECT transaction_id, order_id,
           CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_key,
           customer_id, product_id, store_id, order_time, quantity, unit_price, discount_percentage, sales_amount,
           cost_amount, profit, delivery_days, customer_rating, inventory_level, sales_channel, payment_method,
           order_status, shipping_method, return_flag, return_reason, sales_representative, promotion_code,
           is_unresolved_amount, is_cancelled, is_returned, status_return_mismatch, is_net_revenue
    FROM sales_clean
)""",
]

STAR_CTES = star_ctes(SALES_CLEAN_CTES)

DIM_STORE_SQL = f"WITH {STAR_CTES}\nSELECT * FROM dim_store"
DIM_PRODUCT_SQL = f"WITH {STAR_CTES}\nSELECT * FROM dim_product"
DIM_CUSTOMER_SQL = f"WITH {STAR_CTES}\nSELECT * FROM dim_customer"
FACT_SALES_SQL = f"WITH {STAR_CTES}\nSELECT * FROM fact_sales"

MONTHLY_KPIS_BODY = f"""per_order AS (
    SELECT date_key, customer_id, sum(sales_amount) AS rev, sum(profit) AS prof, sum(quantity) AS units
    FROM fact_sales WHERE is_net_revenue GROUP BY date_key, customer_id
), monthly AS (
    SELECT d.month_start, d.year, d.month, d.year_month,
           sum(rev) AS r, sum(prof) AS p, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units_sold,
           count(DISTINCT customer_id) AS active_customers
    FROM per_order JOIN dim_date d ON per_order.date_key = d.date_key
    GROUP BY d.month_start, d.year, d.month, d.year_month
), growth AS (
    SELECT *, lag(r, 1) OVER (ORDER BY month_start) AS r1, lag(r, 12) OVER (ORDER BY month_start) AS r12,
           sum(r) OVER (PARTITION BY year ORDER BY month_start) AS ytd
    FROM monthly
)
SELECT month_start, year, month, year_month,
       {sql_money('r')} AS net_revenue, {sql_money('p')} AS net_profit, {sql_pct('p', 'r')} AS profit_margin_pct,
       orders, units_sold, active_customers, {sql_div('r', 'orders')} AS avg_order_value,
       {sql_pct('r - r1', 'r1')} AS revenue_mom_pct, {sql_pct('r - r12', 'r12')} AS revenue_yoy_pct,
       {sql_money('ytd')} AS revenue_ytd
FROM growth"""

MONTHLY_KPIS_SQL = f"WITH {STAR_CTES},\n{MONTHLY_KPIS_BODY}"

CATEGORY_PERFORMANCE_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT p.product_category, p.product_subcategory, count(*) AS transactions,
           CAST(sum(f.quantity) AS BIGINT) AS units_sold, sum(f.sales_amount) AS r, sum(f.profit) AS pr
    FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
    WHERE f.is_net_revenue
    GROUP BY p.product_category, p.product_subcategory
)
SELECT product_category, product_subcategory, transactions, units_sold,
       {sql_money('r')} AS net_revenue, {sql_money('pr')} AS net_profit, {sql_pct('pr', 'r')} AS profit_margin_pct,
       {sql_pct('pr', 'sum(pr) OVER ()')} AS share_of_total_profit_pct,
       rank() OVER (ORDER BY pr DESC NULLS FIRST) AS profit_rank
FROM grouped"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT p.product_id, p.product_name, p.product_category, p.product_subcategory,
           CAST(sum(f.quantity) AS BIGINT) AS units_sold, sum(f.sales_amount) AS r, sum(f.profit) AS pr,
           {sql_mean('f.discount_percentage')} AS avg_discount_pct, {sql_mean('f.customer_rating')} AS avg_rating
    FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
    WHERE f.is_net_revenue
    GROUP BY p.product_id, p.product_name, p.product_category, p.product_subcategory
)
SELECT product_id, product_name, product_category, product_subcategory, units_sold,
       {sql_money('r')} AS net_revenue, {sql_money('pr')} AS net_profit, {sql_pct('pr', 'r')} AS profit_margin_pct,
       avg_discount_pct, avg_rating,
       rank() OVER (ORDER BY pr DESC NULLS FIRST) AS profit_rank_desc,
       rank() OVER (ORDER BY pr ASC NULLS LAST) AS profit_rank_asc,
       rank() OVER (PARTITION BY product_category ORDER BY pr DESC NULLS FIRST) AS rank_in_category
FROM grouped"""

STORE_REGION_PERFORMANCE_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT s.store_id, s.store_name, s.country, s.region, s.city,
           count(DISTINCT (f.customer_id, f.date_key)) AS orders, sum(f.sales_amount) AS r, sum(f.profit) AS pr,
           {sql_mean('f.delivery_days')} AS avg_delivery_days, {sql_mean('f.customer_rating')} AS avg_rating
    FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
    WHERE f.is_net_revenue
    GROUP BY s.store_id, s.store_name, s.country, s.region, s.city
)
SELECT store_id, store_name, country, region, city, orders,
       {sql_money('r')} AS net_revenue, {sql_money('pr')} AS net_profit, {sql_pct('pr', 'r')} AS profit_margin_pct,
       {sql_div('r', 'orders')} AS avg_order_value, avg_delivery_days, avg_rating,
       rank() OVER (ORDER BY pr DESC NULLS FIRST) AS profit_rank,
       rank() OVER (PARTITION BY country ORDER BY pr DESC NULLS FIRST) AS profit_rank_in_country
FROM grouped"""

DISCOUNT_IMPACT_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT discount_percentage, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units_sold,
           {sql_mean('quantity')} AS avg_units_per_txn, sum(sales_amount) AS r, sum(profit) AS pr,
           {sql_mean('profit')} AS avg_profit_per_txn, count(*) FILTER (WHERE profit < 0) AS loss_making_txns
    FROM fact_sales WHERE is_net_revenue GROUP BY discount_percentage
)
SELECT discount_percentage, transactions, units_sold, avg_units_per_txn,
       {sql_money('r')} AS net_revenue, {sql_money('pr')} AS net_profit, {sql_pct('pr', 'r')} AS profit_margin_pct,
       avg_profit_per_txn, loss_making_txns, {sql_pct('loss_making_txns', 'transactions')} AS loss_making_pct
FROM grouped"""

RFM_CTES = f"""{STAR_CTES},
end_date AS (SELECT max(d.full_date) AS end_date FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key),
per_customer AS (
    SELECT f.customer_id, max(d.full_date) AS last_order_date,
           count(DISTINCT f.date_key) AS frequency, sum(f.sales_amount) AS m
    FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
    WHERE f.is_net_revenue GROUP BY f.customer_id
), base AS (
    SELECT c.customer_id, c.customer_name, c.customer_gender, c.age_band, c.latest_segment,
           p.last_order_date, CAST(e.end_date - p.last_order_date AS INTEGER) AS recency_days, p.frequency, p.m
    FROM per_customer p JOIN dim_customer c ON p.customer_id = c.customer_id CROSS JOIN end_date e
), scored AS (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS LAST, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY m ASC NULLS LAST, customer_id) AS INTEGER) AS m_score
    FROM base
), rfm AS (
SELECT customer_id, customer_name, customer_gender, age_band, latest_segment, last_order_date, recency_days,
       frequency, {sql_money('m')} AS monetary, {sql_div('m', 'frequency')} AS avg_order_value,
       r_score, f_score, m_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New / Promising'
            WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
            ELSE 'Needs Attention' END AS rfm_segment
FROM scored
)"""

CUSTOMER_RFM_SQL = f"WITH {RFM_CTES}\nSELECT * FROM rfm"

RETURN_CANCEL_RATES_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT p.product_category, s.country, s.region, count(*) AS transactions,
           count(*) FILTER (WHERE f.is_cancelled) AS cancelled_txns,
           count(*) FILTER (WHERE f.is_returned) AS returned_txns,
           count(*) FILTER (WHERE f.status_return_mismatch) AS status_mismatch_txns,
           count(*) FILTER (WHERE NOT f.is_cancelled) AS kept,
           sum(f.sales_amount) FILTER (WHERE f.is_returned AND NOT f.is_cancelled) AS ret
    FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id JOIN dim_store s ON f.store_id = s.store_id
    GROUP BY p.product_category, s.country, s.region
)
SELECT product_category, country, region, transactions, cancelled_txns, returned_txns, status_mismatch_txns,
       {sql_pct('cancelled_txns', 'transactions')} AS cancel_rate_pct, {sql_pct('returned_txns', 'kept')} AS return_rate_pct,
       {sql_money('coalesce(ret, 0)')} AS returned_revenue
FROM grouped"""

PAYMENT_MIX_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT payment_method, sales_channel, count(*) AS transactions, sum(sales_amount) AS r
    FROM fact_sales WHERE is_net_revenue GROUP BY payment_method, sales_channel
)
SELECT payment_method, sales_channel, transactions,
       {sql_pct('transactions', 'sum(transactions) OVER ()')} AS pct_of_transactions,
       {sql_money('r')} AS net_revenue, {sql_div('r', 'transactions')} AS avg_transaction_value
FROM grouped"""

DELIVERY_PERFORMANCE_SQL = f"""WITH {STAR_CTES},
grouped AS (
    SELECT shipping_method, count(*) AS transactions, {sql_mean('delivery_days')} AS avg_delivery_days,
           median(delivery_days) AS med,
           count(*) FILTER (WHERE is_cancelled) AS cancelled,
           count(*) FILTER (WHERE is_returned AND NOT is_cancelled) AS returned,
           count(*) FILTER (WHERE NOT is_cancelled) AS kept,
           {sql_div('sum(CAST(customer_rating AS DECIMAL(38,6))) FILTER (WHERE NOT is_cancelled)',
                    'count(customer_rating) FILTER (WHERE NOT is_cancelled)')} AS avg_rating
    FROM fact_sales GROUP BY shipping_method
)
SELECT shipping_method, transactions, avg_delivery_days, {sql_money('med', 1)} AS median_delivery_days,
       {sql_pct('cancelled', 'transactions')} AS cancel_rate_pct, {sql_pct('returned', 'kept')} AS return_rate_pct,
       avg_rating
FROM grouped"""

# Each published view and the report query behind it.
_VIEW_SQL = {
    "v_monthly_kpis": MONTHLY_KPIS_SQL,
    "v_category_performance": CATEGORY_PERFORMANCE_SQL,
    "v_product_performance": PRODUCT_PERFORMANCE_SQL,
    "v_store_region_performance": STORE_REGION_PERFORMANCE_SQL,
    "v_discount_impact": DISCOUNT_IMPACT_SQL,
    "v_customer_rfm": CUSTOMER_RFM_SQL,
    "v_return_cancel_rates": RETURN_CANCEL_RATES_SQL,
    "v_payment_mix": PAYMENT_MIX_SQL,
    "v_delivery_performance": DELIVERY_PERFORMANCE_SQL,
}

PUBLISH_REPORT_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in _VIEW_SQL.items()
)

REFRESH_AFTER_MERGE_SQL = f"WITH {star_ctes(MERGED_CLEAN_CTES)},\n{MONTHLY_KPIS_BODY}"

_LOOKUPS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS looked_up_by, transaction_id, order_id, customer_id, product_id, store_id, date_key,
       quantity, sales_amount, order_status, return_flag
FROM fact_sales WHERE {name}_id = (SELECT max({name}_id) FROM fact_sales)"""
    for name in ("customer", "product", "order")
)
SALES_LOOKUP_SQL = f"WITH {STAR_CTES}\n{_LOOKUPS}"

CUSTOMER_SEGMENT_HISTORY_SQL = f"""WITH {SALES_CLEAN_CTES},
days AS (
    SELECT customer_id, order_date, customer_segment FROM sales_clean WHERE order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_date ORDER BY order_time DESC NULLS FIRST, transaction_id DESC NULLS LAST) = 1
), starts AS (
    SELECT customer_id, order_date AS valid_from, customer_segment FROM days
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
    QUALIFY lag(order_date) OVER w IS NULL OR customer_segment IS DISTINCT FROM lag(customer_segment) OVER w
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS following FROM starts
)
SELECT p.customer_id, p.valid_from, CAST(p.following - INTERVAL 1 DAY AS DATE) AS valid_to, p.customer_segment,
       count(*) AS transactions,
       CAST(coalesce(sum(s.sales_amount) FILTER (WHERE s.is_net_revenue), 0) AS DECIMAL(38,2)) AS net_revenue
FROM periods p JOIN sales_clean s
  ON s.customer_id IS NOT DISTINCT FROM p.customer_id AND s.order_date >= p.valid_from
 AND (p.following IS NULL OR s.order_date < p.following)
GROUP BY ALL"""
