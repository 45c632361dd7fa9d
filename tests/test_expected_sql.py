"""Each warehouse query against its DuckDB statement over the sf0.01 extracts."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_bag
from fixtures import duck_for
from stratum import jobs
from stratum.plans import address_changes, baskets, insights, quality, restatement


FOLDERS = [os.environ["STRATUM_TEST_FOLDER"]] if os.environ.get("STRATUM_TEST_FOLDER") else ["sf0.01", "odd", "sf0.001"]
_DUCKS: dict[str, object] = {}


def _duck(folder: str):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(folder)
    return _DUCKS[folder]


MORE = [
    ("check_unique_keys", jobs.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    ("check_not_null", jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    ("check_accepted_segments", jobs.check_accepted_segments, quality.CHECK_ACCEPTED_SEGMENTS_SQL),
    ("source_freshness", jobs.source_freshness, quality.SOURCE_FRESHNESS_SQL),
    ("row_count_audit", jobs.row_count_audit, quality.ROW_COUNT_AUDIT_SQL),
    ("referential_integrity_check", jobs.referential_integrity_check, quality.REFERENTIAL_INTEGRITY_CHECK_SQL),
    ("order_total_reconciliation", jobs.order_total_reconciliation, quality.ORDER_TOTAL_RECONCILIATION_SQL),
    ("late_arrival_report", jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    ("duplicate_extract_report", jobs.duplicate_extract_report, quality.DUPLICATE_EXTRACT_REPORT_SQL),
    ("sales_by_category_month", jobs.sales_by_category_month, insights.SALES_BY_CATEGORY_MONTH_SQL),
    ("sales_by_category_month_history", jobs.sales_by_category_month_history, insights.SALES_BY_CATEGORY_MONTH_HISTORY_SQL),
    ("sales_by_ship_region_month", jobs.sales_by_ship_region_month, insights.SALES_BY_SHIP_REGION_MONTH_SQL),
    ("customer_cohort_retention", jobs.customer_cohort_retention, insights.CUSTOMER_COHORT_RETENTION_SQL),
    ("product_profit_at_historical_cost", jobs.product_profit_at_historical_cost,
     insights.PRODUCT_PROFIT_AT_HISTORICAL_COST_SQL),
    ("segment_migration", jobs.segment_migration, insights.SEGMENT_MIGRATION_SQL),
    ("shipping_lead_times", jobs.shipping_lead_times, insights.SHIPPING_LEAD_TIMES_SQL),
    ("product_price_changes", jobs.product_price_changes, insights.PRODUCT_PRICE_CHANGES_SQL),
    ("monthly_revenue_restatement", jobs.monthly_revenue_restatement, restatement.MONTHLY_REVENUE_RESTATEMENT_SQL),
    ("products_bought_together", jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("customer_address_history_report", jobs.customer_address_history_report, address_changes.CUSTOMER_ADDRESS_HISTORY_REPORT_SQL),
    ("repeat_customer_share", jobs.repeat_customer_share, insights.REPEAT_CUSTOMER_SHARE_SQL),
    ("sales_surrogate_keys", jobs.sales_surrogate_keys, jobs.SALES_SURROGATE_KEYS_SQL),
    ("incremental_extract", jobs.incremental_extract, jobs.INCREMENTAL_EXTRACT_SQL),
    ("compact_table", jobs.compact_table, jobs.ORDER_LINE_EXTRACT_SQL),
    ("land_partitioned_extracts", jobs.land_partitioned_extracts, jobs.ORDER_LINE_EXTRACT_SQL),
    ("partition_by_month", jobs.partition_by_month, jobs.PARTITION_BY_MONTH_SQL),
    ("zorder_rewrite", jobs.zorder_rewrite, jobs.ZORDER_REWRITE_SQL),
    ("column_stats", jobs.column_stats, jobs.COLUMN_STATS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_checks_and_analyses_match_expected_sql(spark, data_root, folder, name, job, sql):
    path = os.path.join(data_root, folder)
    assert_same_bag(job(spark, path), _duck(path), sql)
