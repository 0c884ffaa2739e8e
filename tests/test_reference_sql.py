"""The cleaning jobs against their reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest
from tillwright.operators import cleaning_sql as ref
from tillwright.operators import insights_sql as ins
from tillwright.operators import reports_sql as rep
from tillwright.plans import clean_sql
from tillwright.plans import jobs

PAIRS = {
    "dedup_feed": (jobs.dedup_feed_job, ref.DEDUP_FEED_SQL),
    "canonical_region": (jobs.canonical_region_job, ref.CANONICAL_REGION_SQL),
    "normalize_text_fields": (jobs.normalize_text_fields_job, ref.NORMALIZE_TEXT_FIELDS_SQL),
    "normalize_payment": (jobs.normalize_payment_job, ref.NORMALIZE_PAYMENT_SQL),
    "product_lookup": (jobs.product_lookup_job, ref.PRODUCT_LOOKUP_SQL),
    "resolve_name_gender": (jobs.resolve_name_gender_job, ref.RESOLVE_NAME_GENDER_SQL),
    "age_candidates": (jobs.age_candidates_job, ref.AGE_CANDIDATES_SQL),
    "resolve_customer_age": (jobs.resolve_customer_age_job, ref.RESOLVE_CUSTOMER_AGE_SQL),
    "resolve_customers": (jobs.resolve_customers_job, ref.RESOLVE_CUSTOMERS_SQL),
    "cast_feed_types": (jobs.cast_feed_types_job, ref.CAST_FEED_TYPES_SQL),
    "attribute_variants": (jobs.attribute_variants_job, ref.ATTRIBUTE_VARIANTS_SQL),
    "late_arrival_report": (jobs.late_arrival_report_job, ref.LATE_ARRIVAL_REPORT_SQL),
    "quarantine_feed_csv": (jobs.quarantine_feed_csv_job, ref.QUARANTINE_FEED_CSV_SQL),
    "clean_sales_feed": (jobs.clean_sales_feed_job, clean_sql.CLEAN_SALES_FEED_SQL),
    "repair_financials": (jobs.repair_financials_job, clean_sql.REPAIR_FINANCIALS_SQL),
    "delivery_medians": (jobs.delivery_medians_job, clean_sql.DELIVERY_MEDIANS_SQL),
    "dim_store": (jobs.dim_store_job, rep.DIM_STORE_SQL),
    "dim_product": (jobs.dim_product_job, rep.DIM_PRODUCT_SQL),
    "dim_customer": (jobs.dim_customer_job, rep.DIM_CUSTOMER_SQL),
    "fact_sales": (jobs.fact_sales_job, rep.FACT_SALES_SQL),
    "monthly_kpis": (jobs.monthly_kpis_job, rep.MONTHLY_KPIS_SQL),
    "category_performance": (jobs.category_performance_job, rep.CATEGORY_PERFORMANCE_SQL),
    "product_performance": (jobs.product_performance_job, rep.PRODUCT_PERFORMANCE_SQL),
    "store_region_performance": (jobs.store_region_performance_job, rep.STORE_REGION_PERFORMANCE_SQL),
    "discount_impact": (jobs.discount_impact_job, rep.DISCOUNT_IMPACT_SQL),
    "customer_rfm": (jobs.customer_rfm_job, rep.CUSTOMER_RFM_SQL),
    "return_cancel_rates": (jobs.return_cancel_rates_job, rep.RETURN_CANCEL_RATES_SQL),
    "payment_mix": (jobs.payment_mix_job, rep.PAYMENT_MIX_SQL),
    "delivery_performance": (jobs.delivery_performance_job, rep.DELIVERY_PERFORMANCE_SQL),
    "publish_report_views": (jobs.publish_report_views_job, rep.PUBLISH_REPORT_VIEWS_SQL),
    "promo_season_margin": (jobs.promo_season_margin_job, ins.PROMO_SEASON_MARGIN_SQL),
    "channel_region_profit": (jobs.channel_region_profit_job, ins.CHANNEL_REGION_PROFIT_SQL),
    "inventory_vs_discount": (jobs.inventory_vs_discount_job, ins.INVENTORY_VS_DISCOUNT_SQL),
    "margin_guardrail": (jobs.margin_guardrail_job, ins.MARGIN_GUARDRAIL_SQL),
    "order_id_audit": (jobs.order_id_audit_job, ins.ORDER_ID_AUDIT_SQL),
    "customer_lifecycle": (jobs.customer_lifecycle_job, ins.CUSTOMER_LIFECYCLE_SQL),
    "hourly_sales_profile": (jobs.hourly_sales_profile_job, ins.HOURLY_SALES_PROFILE_SQL),
    "sales_rep_performance": (jobs.sales_rep_performance_job, ins.SALES_REP_PERFORMANCE_SQL),
    "promotion_code_performance": (jobs.promotion_code_performance_job, ins.PROMOTION_CODE_PERFORMANCE_SQL),
    "return_reason_breakdown": (jobs.return_reason_breakdown_job, ins.RETURN_REASON_BREAKDOWN_SQL),
    "basket_size_profile": (jobs.basket_size_profile_job, ins.BASKET_SIZE_PROFILE_SQL),
    "segment_demographics": (jobs.segment_demographics_job, ins.SEGMENT_DEMOGRAPHICS_SQL),
    "payment_revenue_share": (jobs.payment_revenue_share_job, ins.PAYMENT_REVENUE_SHARE_SQL),
    "product_margin_volume_rank": (jobs.product_margin_volume_rank_job, ins.PRODUCT_MARGIN_VOLUME_RANK_SQL),
    "leakage_by_cause": (jobs.leakage_by_cause_job, ins.LEAKAGE_BY_CAUSE_SQL),
    "missing_core_fields": (jobs.missing_core_fields_job, ins.MISSING_CORE_FIELDS_SQL),
    "revenue_impact": (jobs.revenue_impact_job, ins.REVENUE_IMPACT_SQL),
    "validate_clean_sales": (jobs.validate_clean_sales_job, ins.VALIDATE_CLEAN_SALES_SQL),
    "orphan_foreign_keys": (jobs.orphan_foreign_keys_job, ins.ORPHAN_FOREIGN_KEYS_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report_job, ins.DUPLICATE_KEY_REPORT_SQL),
    "store_daily_revenue": (jobs.store_daily_revenue_job, ins.STORE_DAILY_REVENUE_SQL),
    "repeat_buyer_mix": (jobs.repeat_buyer_mix_job, ins.REPEAT_BUYER_MIX_SQL),
    "order_customer_components": (jobs.order_customer_components_job, ins.ORDER_CUSTOMER_COMPONENTS_SQL),
    "load_feed_csv": (jobs.load_feed_csv_job, clean_sql.LOAD_FEED_CSV_SQL),
    "merge_feed_drop": (jobs.merge_feed_drop_job, clean_sql.MERGE_FEED_DROP_SQL),
    "incremental_merge_drop": (jobs.incremental_merge_drop_job, clean_sql.MERGE_FEED_DROP_SQL),
    "sales_lookup": (jobs.sales_lookup_job, rep.SALES_LOOKUP_SQL),
    "customer_segment_history": (jobs.customer_segment_history_job, rep.CUSTOMER_SEGMENT_HISTORY_SQL),
    "refresh_after_merge": (jobs.refresh_after_merge_job, rep.REFRESH_AFTER_MERGE_SQL),
    "rfm_discount_targeting": (jobs.rfm_discount_targeting_job, ins.RFM_DISCOUNT_TARGETING_SQL),
    "stage_typed_sales": (jobs.stage_typed_sales_job, clean_sql.STAGE_TYPED_SALES_SQL),
    "flag_financials": (jobs.flag_financials_job, clean_sql.FLAG_FINANCIALS_SQL),
    "recover_quantity": (jobs.recover_quantity_job, clean_sql.RECOVER_QUANTITY_SQL),
    "recover_discount": (jobs.recover_discount_job, clean_sql.RECOVER_DISCOUNT_SQL),
    "reconcile_sales_amount": (jobs.reconcile_sales_amount_job, clean_sql.RECONCILE_SALES_AMOUNT_SQL),
    "reconcile_profit": (jobs.reconcile_profit_job, clean_sql.RECONCILE_PROFIT_SQL),
    "impute_delivery_days": (jobs.impute_delivery_days_job, clean_sql.IMPUTE_DELIVERY_DAYS_SQL),
    "business_flags": (jobs.business_flags_job, clean_sql.BUSINESS_FLAGS_SQL),
    "not_null_violations": (jobs.not_null_violations_job, ins.NOT_NULL_VIOLATIONS_SQL),
    "reconcile_warehouse": (jobs.reconcile_warehouse_job, ins.RECONCILE_WAREHOUSE_SQL),
    "refresh_warehouse": (jobs.refresh_warehouse_job, ins.REFRESH_WAREHOUSE_SQL),
    "build_star_schema": (jobs.build_star_schema_job, ins.BUILD_STAR_SCHEMA_SQL),
    "order_value_bands": (jobs.order_value_bands_job, ins.ORDER_VALUE_BANDS_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_quality_log_counts_match_reference_sql(spark, data_root, sample):
    from tests.reference import run_sql

    folder = os.path.join(data_root, sample)
    got = {r["rule_no"]: (r["step"], r["rows_affected"]) for r in jobs.data_quality_log_job(spark, folder).collect()}
    _, rows = run_sql(folder, ins.DATA_QUALITY_COUNTS_SQL)
    assert got == {no: (step, n) for no, step, n in rows}
