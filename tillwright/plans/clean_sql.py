"""Reference SQL (DuckDB dialect) for the cleaning job, used to test the Spark plan.

``SALES_CLEAN_CTES`` restates the whole job, from the raw feed to
sales_clean, as one chain of common table expressions.  The financial repair
is computed on integer cents (HUGEINT) so that every division is rounded
exactly once, halves away from zero, as the Spark job does.
"""

from __future__ import annotations

from tillwright.sources.feed import FEED_COLUMNS
from tillwright.operators.cleaning_sql import (
    AGE_CANDIDATES_CTE,
    CUSTOMERS_CTE,
    DEDUP_CTE,
    NAME_GENDER_CTE,
    PRODUCT_LOOKUP_CTE,
    RESOLVED_AGE_CTE,
    SQL_PAYMENT,
    TYPED_COLUMNS_SQL,
    sql_clean_label,
)


def sql_round_div(num: str, den: str) -> str:
    """Integer num / den rounded half away from zero (operands are HUGEINT expressions)."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)"
    )


def _cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


STAGED_CTE = f"""staged AS (
    SELECT d.transaction_id, d.order_id, d.customer_id,
           c.customer_name, c.customer_gender,
           {sql_clean_label('d.customer_segment')} AS customer_segment,
           c.customer_age,
           {TYPED_COLUMNS_SQL},
           {sql_clean_label('d.sales_channel')} AS sales_channel,
           d.store_id, d.store_name, d.country,
           r.region_clean AS region,
           {sql_clean_label('d.city')} AS city,
           d.product_id, p.product_name, p.product_category, p.product_subcategory,
           {SQL_PAYMENT} AS payment_method,
           {sql_clean_label('d.order_status')} AS order_status,
           {sql_clean_label('d.shipping_method')} AS shipping_method,
           {sql_clean_label('d.return_flag')} AS return_flag,
           {sql_clean_label('d.return_reason')} AS return_reason,
           d.sales_representative, d.promotion_code
    FROM dedup d
    LEFT JOIN store_regions r ON d.store_id = r.store_id
    LEFT JOIN product_lookup p ON d.product_id = p.product_id
    LEFT JOIN customers c ON d.customer_id = c.customer_id
)"""

# Exact integer forms: sales and price in cents, discount in hundredths of a percent.
_S, _P = _cents("sales_amount_raw"), _cents("unit_price")
_D = _cents("discount_pct_raw")

_TIERS = (0, 5, 10, 15, 20, 25, 30)
_DIST = {t: f"abs(100 * {_S} - quantity_clean * {_P} * {100 - t})" for t in _TIERS}
_NEAREST = "CASE " + " ".join(
    f"WHEN {_DIST[t]} = least({', '.join(_DIST.values())}) THEN {t}" for t in _TIERS
) + " END"

FINANCIAL_CTE = f"""flagged AS (
    SELECT *,
           quantity_raw <= 0 AS is_bad_qty,
           discount_pct_raw NOT IN (0, 5, 10, 15, 20, 25, 30) AS is_bad_disc,
           abs(sales_amount_raw - cost_amount - profit_raw) <= 0.05 AS profit_confirms_sales
    FROM staged
), qty AS (
    SELECT *,
           CAST(CASE WHEN is_bad_qty AND profit_confirms_sales AND unit_price > 0 AND discount_pct_raw < 100
                THEN {sql_round_div(f"{_S} * 10000", f"{_P} * (10000 - {_D})")}
                ELSE quantity_raw END AS BIGINT) AS quantity_clean
    FROM flagged
), disc AS (
    SELECT *,
           CAST(CASE WHEN is_bad_disc AND profit_confirms_sales THEN
                    CASE WHEN quantity_clean IS NULL OR quantity_clean <= 0 OR unit_price IS NULL OR unit_price = 0
                         THEN NULL ELSE {_NEAREST} END
                ELSE discount_pct_raw END AS DECIMAL(6,2)) AS discount_pct_clean
    FROM qty
), calc AS (
    SELECT *,
           CAST(CAST({sql_round_div(f"quantity_clean * {_P} * (10000 - {_cents('discount_pct_clean')})", "10000")}
                AS DOUBLE) / 100 AS DECIMAL(18,2)) AS calc_amount
    FROM disc
), off AS (
    SELECT *,
           abs(sales_amount_raw - calc_amount) > greatest(0.10, 0.002 * abs(calc_amount)) AS is_off
    FROM calc
), sales AS (
    SELECT *,
           CAST(CASE WHEN is_off AND abs(calc_amount - cost_amount - profit_raw) <= 0.05 THEN calc_amount
                ELSE sales_amount_raw END AS DECIMAL(18,2)) AS sales_amount_clean,
           is_off AND abs(calc_amount - cost_amount - profit_raw) > 0.05 AS is_unresolved_amount
    FROM off
), financial AS (
    SELECT *,
           CAST(CASE WHEN abs(sales_amount_clean - cost_amount - profit_raw) > 0.05 AND NOT is_unresolved_amount
                THEN sales_amount_clean - cost_amount ELSE profit_raw END AS DECIMAL(18,2)) AS profit_clean
    FROM sales
)"""

MEDIANS_CTE = """medians AS (
    SELECT shipping_method, CAST(median(CAST(delivery_days_raw AS DOUBLE)) AS DOUBLE) AS median_days
    FROM financial GROUP BY shipping_method HAVING count(delivery_days_raw) > 0
)"""

SALES_CLEAN_CTE = """sales_clean AS (
    SELECT f.transaction_id, f.order_id, f.customer_id, f.customer_name, f.customer_gender, f.customer_segment,
           f.customer_age, f.order_date, f.order_time, f.order_year, f.sales_channel, f.store_id, f.store_name,
           f.country, f.region, f.city, f.product_id, f.product_name, f.product_category, f.product_subcategory,
           f.quantity_clean AS quantity, f.unit_price, f.discount_pct_clean AS discount_percentage,
           f.sales_amount_clean AS sales_amount, f.cost_amount, f.profit_clean AS profit, f.payment_method,
           f.order_status, f.shipping_method,
           coalesce(CAST(f.delivery_days_raw AS DOUBLE),
                    CASE WHEN f.shipping_method = 'Pickup' THEN 0.0 ELSE m.median_days END) AS delivery_days,
           f.return_flag, f.return_reason, f.sales_representative, f.promotion_code, f.customer_rating,
           f.inventory_level, f.is_unresolved_amount,
           f.order_status = 'Cancelled' AS is_cancelled,
           f.return_flag = 'Yes' OR f.order_status = 'Returned' AS is_returned,
           f.return_flag = 'Yes' AND f.order_status <> 'Returned' AS status_return_mismatch,
           f.order_status <> 'Cancelled' AS is_net_revenue
    FROM financial f LEFT JOIN medians m ON f.shipping_method = m.shipping_method
)"""

# Everything after dedup, reading the ``dedup`` CTE.
AFTER_DEDUP_CTES = [
    PRODUCT_LOOKUP_CTE,
    NAME_GENDER_CTE,
    AGE_CANDIDATES_CTE,
    RESOLVED_AGE_CTE,
    CUSTOMERS_CTE,
    STAGED_CTE,
    FINANCIAL_CTE,
    MEDIANS_CTE,
    SALES_CLEAN_CTE,
]

SALES_CLEAN_CTES = ",\n".join([DEDUP_CTE, *AFTER_DEDUP_CTES])

CLEAN_SALES_FEED_SQL = f"WITH {SALES_CLEAN_CTES}\nSELECT * FROM sales_clean"

REPAIR_FINANCIALS_SQL = f"""WITH {SALES_CLEAN_CTES}
SELECT transaction_id, quantity_raw, unit_price, discount_pct_raw, sales_amount_raw, cost_amount, profit_raw,
       delivery_days_raw, is_bad_qty, is_bad_disc, profit_confirms_sales, quantity_clean, discount_pct_clean,
       calc_amount, sales_amount_clean, is_unresolved_amount, profit_clean
FROM financial"""

DELIVERY_MEDIANS_SQL = f"WITH {SALES_CLEAN_CTES}\nSELECT * FROM medians"

STAGE_TYPED_SALES_SQL = f"""WITH {SALES_CLEAN_CTES}
SELECT transaction_id, order_id, customer_id, customer_name, customer_gender, customer_segment, customer_age,
       order_date, order_time, order_year, sales_channel, store_id, store_name, country, region, city,
       product_id, product_name, product_category, product_subcategory, quantity_raw, unit_price,
       discount_pct_raw, sales_amount_raw, cost_amount, profit_raw, payment_method, order_status,
       shipping_method, delivery_days_raw, return_flag, return_reason, sales_representative, promotion_code,
       customer_rating, inventory_level
FROM staged"""

FLAG_FINANCIALS_SQL = f"""WITH {SALES_CLEAN_CTES}
SELECT transaction_id, is_bad_qty, is_bad_disc, profit_confirms_sales FROM financial"""

RECOVER_QUANTITY_SQL = f"WITH {SALES_CLEAN_CTES}\nSELECT transaction_id, quantity_clean FROM financial"

RECOVER_DISCOUNT_SQL = f"WITH {SALES_CLEAN_CTES}\nSELECT transaction_id, discount_pct_clean FROM financial"

RECONCILE_SALES_AMOUNT_SQL = f"""WITH {SALES_CLEAN_CTES}
SELECT transaction_id, calc_amount, is_off, sales_amount_clean, is_unresolved_amount FROM financial"""

RECONCILE_PROFIT_SQL = f"WITH {SALES_CLEAN_CTES}\nSELECT transaction_id, profit_clean FROM financial"

IMPUTE_DELIVERY_DAYS_SQL = f"""WITH {SALES_CLEAN_CTES}
SELECT f.transaction_id, f.shipping_method, f.delivery_days_raw, s.delivery_days
FROM financial f JOIN sales_clean s ON f.transaction_id IS NOT DISTINCT FROM s.transaction_id"""

BUSINESS_FLAGS_SQL = f"""WITH {SALES_CLEAN_CTES}
SELECT transaction_id, is_cancelled, is_net_revenue, is_returned, status_return_mismatch FROM sales_clean"""


# A drop line split into fields: quoted fields keep commas and lose their quotes
# (a doubled quote is one quote); an unquoted empty field is NULL.
_FIELDS = (
    "list_transform(regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1), "
    "lambda t: CASE WHEN starts_with(t, '\"') THEN replace(t[2:-2], '\"\"', '\"') "
    "WHEN t = '' THEN NULL ELSE t END)"
)

DROP_RECORDS_CTE = f"""drop_lines AS (
    SELECT DISTINCT file_name, line_no, line FROM feed_lines WHERE line_no > 1
), drop_fields AS (
    SELECT file_name, line_no, {_FIELDS} AS f FROM drop_lines
), drop_records AS (
    SELECT file_name, line_no, {", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(FEED_COLUMNS))}
    FROM drop_fields
    WHERE file_name NOT IN (SELECT file_name FROM drop_fields WHERE len(f) <> {len(FEED_COLUMNS)})
)"""

LOAD_FEED_CSV_SQL = f"WITH {DROP_RECORDS_CTE}\nSELECT * FROM drop_records"

_MERGED_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in FEED_COLUMNS)

# Stored rows and accepted drop records; every drop record arrives after every stored row.
MERGED_DEDUP_CTE = f"""combined AS (
    SELECT {", ".join(FEED_COLUMNS)}, source_file, received_at, false AS from_drop, CAST(NULL AS BIGINT) AS drop_line_no
    FROM sales_feed
    UNION ALL
    SELECT {", ".join(FEED_COLUMNS)}, file_name, CAST(NULL AS TIMESTAMP), true, line_no FROM drop_records
), dedup AS (
    SELECT * EXCLUDE (copy_rank) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY from_drop DESC, received_at DESC NULLS LAST, source_file DESC NULLS LAST,
                     drop_line_no DESC NULLS LAST, {_MERGED_ORDER}
        ) AS copy_rank
        FROM combined
    ) WHERE copy_rank = 1
)"""

MERGED_CLEAN_CTES = ",\n".join([DROP_RECORDS_CTE, MERGED_DEDUP_CTE, *AFTER_DEDUP_CTES])

MERGE_FEED_DROP_SQL = f"WITH {MERGED_CLEAN_CTES}\nSELECT * FROM sales_clean"
