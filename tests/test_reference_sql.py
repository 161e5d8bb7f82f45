"""Each job whose result plain SQL can state is compared with that SQL run by DuckDB over the same tables."""

import pytest

from compare import compare
from furrow.plans import messages, sales, sensors, topics

CASES = {
    "revenue_by_category": (sales.revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL),
    "revenue_per_minute": (sales.revenue_per_minute, sales.REVENUE_PER_MINUTE_SQL),
    "revenue_by_product": (sales.revenue_by_product, sales.REVENUE_BY_PRODUCT_SQL),
    "table_preview": (sales.table_preview, sales.TABLE_PREVIEW_SQL),
    "top_products_by_revenue": (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    "category_hourly_rollup": (sales.category_hourly_rollup, sales.CATEGORY_HOURLY_ROLLUP_SQL),
    "product_category_conflicts": (sales.product_category_conflicts, sales.PRODUCT_CATEGORY_CONFLICTS_SQL),
    "repeated_transaction_ids": (sales.repeated_transaction_ids, sales.REPEATED_TRANSACTION_IDS_SQL),
    "daily_category_running_revenue": (sales.daily_category_running_revenue, sales.DAILY_CATEGORY_RUNNING_REVENUE_SQL),
    "sales_range_outliers": (sales.sales_range_outliers, sales.SALES_RANGE_OUTLIERS_SQL),
    "category_spelling_report": (sales.category_spelling_report, sales.CATEGORY_SPELLING_REPORT_SQL),
    "sales_incremental_poll": (sales.sales_incremental_poll, sales.SALES_INCREMENTAL_POLL_SQL),
    "heavy_hitter_products": (sales.heavy_hitter_products, sales.HEAVY_HITTER_PRODUCTS_SQL),
    "csv_revenue": (messages.csv_revenue, messages.CSV_REVENUE_SQL),
    "sales_records_reject_summary": (sales.sales_records_reject_summary, sales.SALES_RECORDS_REJECT_SUMMARY_SQL),
    "telemetry_dedup": (sensors.telemetry_dedup, sensors.TELEMETRY_DEDUP_SQL),
    "key_from_field": (sensors.key_from_field, sensors.KEY_FROM_FIELD_SQL),
    "epoch_to_timestamp": (sensors.epoch_to_timestamp, sensors.EPOCH_TO_TIMESTAMP_SQL),
    "stored_reading_alerts": (sensors.stored_reading_alerts, sensors.STORED_READING_ALERTS_SQL),
    "sensor_readings_cleanup": (sensors.sensor_readings_cleanup, sensors.SENSOR_READINGS_CLEANUP_SQL),
    "telemetry_validation": (sensors.telemetry_validation, sensors.TELEMETRY_VALIDATION_SQL),
    "sensor_hourly_alert_counts": (sensors.sensor_hourly_alert_counts, sensors.SENSOR_HOURLY_ALERT_COUNTS_SQL),
    "sensor_lateness_profile": (sensors.sensor_lateness_profile, sensors.SENSOR_LATENESS_PROFILE_SQL),
    "status_rule_disagreement": (sensors.status_rule_disagreement, sensors.STATUS_RULE_DISAGREEMENT_SQL),
    "top_alerting_sensors": (sensors.top_alerting_sensors, sensors.TOP_ALERTING_SENSORS_SQL),
    "silent_sensors": (sensors.silent_sensors, sensors.SILENT_SENSORS_SQL),
    "sensor_hourly_levels": (sensors.sensor_hourly_levels, sensors.SENSOR_HOURLY_LEVELS_SQL),
    "alert_limit_tuning": (sensors.alert_limit_tuning, sensors.ALERT_LIMIT_TUNING_SQL),
    "topic_delivery_audit": (topics.topic_delivery_audit, topics.TOPIC_DELIVERY_AUDIT_SQL),
    "alert_episodes": (sensors.alert_episodes, sensors.ALERT_EPISODES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    import os

    data_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    ok, message = compare(job(spark, data_dir), sql, data_dir)
    assert ok, message
