"""Each job against its DuckDB statement, on the sf0.01 tables and on the odd-row tables."""

from __future__ import annotations

import os

import pytest

from logcube.plans import behaviour, corrections, files, ingest_runs, raw_logs, reports, rollups, storage, streams
from tests.helpers import assert_same, duck

CASES = [
    (reports.top_hosts_daily, reports.TOP_HOSTS_DAILY_SQL),
    (reports.user_daily_activity, reports.USER_DAILY_ACTIVITY_SQL),
    (reports.blocked_requests_report, reports.BLOCKED_REQUESTS_REPORT_SQL),
    (reports.threat_risk_summary, reports.THREAT_RISK_SUMMARY_SQL),
    (reports.virus_detections, reports.VIRUS_DETECTIONS_SQL),
    (reports.hourly_traffic_series, reports.HOURLY_TRAFFIC_SERIES_SQL),
    (reports.host_first_seen, reports.HOST_FIRST_SEEN_SQL),
    (reports.company_daily_traffic, reports.COMPANY_DAILY_TRAFFIC_SQL),
    (reports.top_users_by_bytes, reports.TOP_USERS_BY_BYTES_SQL),
    (reports.application_usage, reports.APPLICATION_USAGE_SQL),
    (reports.supplier_country_traffic, reports.SUPPLIER_COUNTRY_TRAFFIC_SQL),
    (reports.partition_date_mismatch, reports.PARTITION_DATE_MISMATCH_SQL),
    (reports.dedupe_enriched, reports.DEDUPE_ENRICHED_SQL),
    (reports.lookup_miss_report, reports.LOOKUP_MISS_REPORT_SQL),
    (reports.late_backlog_by_site, reports.LATE_BACKLOG_BY_SITE_SQL),
    (reports.user_directory_current, reports.USER_DIRECTORY_CURRENT_SQL),
    (reports.org_snapshot_changes, reports.ORG_SNAPSHOT_CHANGES_SQL),
    (reports.enrich_users, reports.ENRICH_USERS_SQL),
    (reports.enrich_org, reports.ENRICH_ORG_SQL),
    (reports.denied_category_trend, reports.DENIED_CATEGORY_TREND_SQL),
    (reports.user_session_activity, reports.USER_SESSION_ACTIVITY_SQL),
    (reports.arrival_lag_profile, reports.ARRIVAL_LAG_PROFILE_SQL),
    (behaviour.attribute_anonymous_requests, behaviour.ATTRIBUTE_ANONYMOUS_REQUESTS_SQL),
    (behaviour.host_contact_regularity, behaviour.HOST_CONTACT_REGULARITY_SQL),
    (behaviour.user_upload_baseline, behaviour.USER_UPLOAD_BASELINE_SQL),
    (rollups.rollup_daily, rollups.ROLLUP_DAILY_SQL),
    (rollups.lookback_rollup_refresh, rollups.LOOKBACK_ROLLUP_REFRESH_SQL),
    (rollups.lookback_slice_summary, rollups.LOOKBACK_SLICE_SUMMARY_SQL),
    (rollups.late_rollup_merge, rollups.LATE_ROLLUP_MERGE_SQL),
    (rollups.merge_rollup, rollups.MERGE_ROLLUP_SQL),
    (rollups.write_rollup, rollups.WRITE_ROLLUP_SQL),
    (rollups.backfill_rollup_range, rollups.BACKFILL_ROLLUP_RANGE_SQL),
    (rollups.replay_late_merge, rollups.REPLAY_LATE_MERGE_SQL),
    (rollups.rollup_consistency_check, rollups.ROLLUP_CONSISTENCY_CHECK_SQL),
    (rollups.segment_catalog, rollups.SEGMENT_CATALOG_SQL),
    (rollups.read_rollup_days, rollups.READ_ROLLUP_DAYS_SQL),
    (rollups.delta_dates, rollups.DELTA_DATES_SQL),
    (storage.write_enriched, storage.WRITE_ENRICHED_SQL),
    (storage.scan_enriched, storage.SCAN_ENRICHED_SQL),
    (storage.scan_lookback, storage.SCAN_LOOKBACK_SQL),
    (storage.quarantine_bad_dates, storage.QUARANTINE_BAD_DATES_SQL),
    (storage.filter_intervals, storage.FILTER_INTERVALS_SQL),
    (storage.partition_paths, storage.PARTITION_PATHS_SQL),
    (storage.day_interval, storage.DAY_INTERVAL_SQL),
    (storage.covering_interval, storage.COVERING_INTERVAL_SQL),
    (storage.route_late, storage.ROUTE_LATE_SQL),
    (storage.ip_lookup_daily, storage.IP_LOOKUP_DAILY_SQL),
    (storage.keyed_bulk_load, storage.KEYED_BULK_LOAD_SQL),
    (files.file_manifest, files.FILE_MANIFEST_SQL),
    (files.new_files, files.NEW_FILES_SQL),
    (files.mark_processed, files.MARK_PROCESSED_SQL),
    (files.consume_landed_files, files.CONSUME_LANDED_FILES_SQL),
    (files.stage_metrics, files.STAGE_METRICS_SQL),
    (raw_logs.union_sites, raw_logs.UNION_SITES_SQL),
    (raw_logs.scan_unprocessed, raw_logs.SCAN_UNPROCESSED_SQL),
    (raw_logs.missing_site_report, raw_logs.MISSING_SITE_REPORT_SQL),
    (raw_logs.redelivered_files, raw_logs.REDELIVERED_FILES_SQL),
    (raw_logs.land_raw, raw_logs.LAND_RAW_SQL),
    (raw_logs.add_lineage, raw_logs.ADD_LINEAGE_SQL),
    (raw_logs.add_reserved_columns, raw_logs.ADD_RESERVED_COLUMNS_SQL),
    (raw_logs.access_status_summary, raw_logs.ACCESS_STATUS_SUMMARY_SQL),
    (corrections.import_enriched_text, corrections.IMPORT_ENRICHED_TEXT_SQL),
    (corrections.correct_daily_totals, corrections.CORRECT_DAILY_TOTALS_SQL),
    (ingest_runs.observed_run_metrics, ingest_runs.OBSERVED_RUN_METRICS_SQL),
    (ingest_runs.reingest_site, ingest_runs.REINGEST_SITE_SQL),
    (storage.lookup_requests, storage.LOOKUP_REQUESTS_SQL),
    (streams.stream_site_traffic, streams.STREAM_SITE_TRAFFIC_SQL),
    (raw_logs.infer_site_layout, raw_logs.INFER_SITE_LAYOUT_SQL),
    (raw_logs.changed_redeliveries, raw_logs.CHANGED_REDELIVERIES_SQL),
    (rollups.rollup_gaps, rollups.ROLLUP_GAPS_SQL),
    (rollups.publish_rollup_changes, rollups.PUBLISH_ROLLUP_CHANGES_SQL),
    (behaviour.virus_exposure, behaviour.VIRUS_EXPOSURE_SQL),
    (streams.stream_rollup, streams.STREAM_ROLLUP_SQL),
    (streams.stream_route_late, streams.STREAM_ROUTE_LATE_SQL),
    (streams.stream_ip_lookup, streams.STREAM_IP_LOOKUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_duckdb(spark, job, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, tables), duck(tables), sql)
