"""Each query against its reference SQL in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck
from tests.helpers import rows_of, sql_rows
from tidemark.operators import quality
from tidemark.plans import analytics, diagnostics, loads, market, observations

PAIRS = [
    (observations.latest_prices, observations.LATEST_PRICES_SQL),
    (observations.valid_observations, observations.VALID_OBSERVATIONS_SQL),
    (observations.batch_prices, observations.BATCH_PRICES_SQL),
    (observations.product_keys, observations.PRODUCT_KEY_SQL),
    (observations.display_names, observations.CLEAN_PRODUCT_NAME_SQL),
    (diagnostics.raw_name_hashes, diagnostics.RAW_NAME_HASH_SQL),
    (diagnostics.parsed_timestamps, diagnostics.PARSE_INGEST_TIMESTAMP_SQL),
    (diagnostics.dedup_observations, diagnostics.DEDUP_OBSERVATIONS_SQL),
    (diagnostics.select_batch, diagnostics.SELECT_BATCH_SQL),
    (diagnostics.preview_rows, diagnostics.PREVIEW_ROWS_SQL),
    (diagnostics.name_variants_per_key, diagnostics.NAME_VARIANTS_PER_KEY_SQL),
    (diagnostics.key_collisions, diagnostics.KEY_COLLISIONS_SQL),
    (diagnostics.empty_key_rows, diagnostics.EMPTY_KEY_ROWS_SQL),
    (diagnostics.timestamp_text_variants, diagnostics.TIMESTAMP_TEXT_VARIANTS_SQL),
    (diagnostics.late_deliveries, diagnostics.LATE_DELIVERIES_SQL),
    (diagnostics.timestamp_quarantine, diagnostics.TIMESTAMP_QUARANTINE_SQL),
    (diagnostics.invalid_price_rows, diagnostics.INVALID_PRICE_ROWS_SQL),
    (diagnostics.unknown_platform_rows, diagnostics.UNKNOWN_PLATFORM_ROWS_SQL),
    (diagnostics.watermark_dropped_rows, diagnostics.WATERMARK_DROPPED_ROWS_SQL),
    (diagnostics.daily_load_readiness, diagnostics.DAILY_LOAD_READINESS_SQL),
    (diagnostics.resent_files, diagnostics.RESENT_FILES_SQL),
    (analytics.batch_volume_monitor, analytics.BATCH_VOLUME_MONITOR_SQL),
    (analytics.daily_price_summary, analytics.DAILY_PRICE_SUMMARY_SQL),
    (analytics.price_changes, analytics.PRICE_CHANGES_SQL),
    (analytics.top_price_drops, analytics.TOP_PRICE_DROPS_SQL),
    (analytics.price_history_intervals, analytics.PRICE_HISTORY_INTERVALS_SQL),
    (analytics.cross_platform_price_gap, analytics.CROSS_PLATFORM_PRICE_GAP_SQL),
    (analytics.vanished_listings, analytics.VANISHED_LISTINGS_SQL),
    (analytics.table_vs_feed_coverage, analytics.TABLE_VS_FEED_COVERAGE_SQL),
    (analytics.platform_price_index, analytics.PLATFORM_PRICE_INDEX_SQL),
    (analytics.product_lifespan, analytics.PRODUCT_LIFESPAN_SQL),
    (analytics.price_volatility, analytics.PRICE_VOLATILITY_SQL),
    (analytics.platform_overlap, analytics.PLATFORM_OVERLAP_SQL),
    (analytics.price_percentiles_daily, analytics.PRICE_PERCENTILES_DAILY_SQL),
    (analytics.stale_listings, analytics.STALE_LISTINGS_SQL),
    (analytics.price_outliers_robust, analytics.PRICE_OUTLIERS_ROBUST_SQL),
    (market.real_discounts, market.REAL_DISCOUNTS_SQL),
    (market.competitor_price_response, market.COMPETITOR_PRICE_RESPONSE_SQL),
    (market.daily_price_panel, market.DAILY_PRICE_PANEL_SQL),
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_price_range, quality.CHECK_PRICE_RANGE_SQL),
    (quality.check_accepted_platforms, quality.CHECK_ACCEPTED_PLATFORMS_SQL),
    (quality.check_unique_product_platform, quality.CHECK_UNIQUE_PRODUCT_PLATFORM_SQL),
    (quality.run_quality_checks, quality.RUN_QUALITY_CHECKS_SQL),
    (loads.high_water_mark_of_table, loads.HIGH_WATER_MARK_SQL),
    (loads.newer_than_table_mark, loads.NEWER_THAN_MARK_SQL),
    (loads.load_prices_initial, loads.LOAD_PRICES_INITIAL_SQL),
    (loads.load_prices_initial_dedup, loads.LOAD_PRICES_INITIAL_DEDUP_SQL),
    (loads.load_prices_incremental, loads.LOAD_PRICES_INCREMENTAL_SQL),
    (loads.load_prices_incremental_per_platform, loads.LOAD_PRICES_INCREMENTAL_PER_PLATFORM_SQL),
    (loads.upsert_prices, loads.UPSERT_PRICES_SQL),
    (loads.upsert_change_summary, loads.UPSERT_CHANGE_SUMMARY_SQL),
    (loads.repair_duplicate_keys, loads.REPAIR_DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, small, query, sql):
    cols, want = sql_rows(duck(small), sql)
    assert rows_of(query(spark, small), cols) == want
