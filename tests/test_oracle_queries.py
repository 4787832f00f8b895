"""Each job compared with its reference SQL in DuckDB at two scales."""

import pytest

from sightline.plans import (activity, analytics, cameras, configured, history, landing, master, nightly, ods,
                             profiles, quality, reports)
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (ods.locations_flagged, ods.LOCATIONS_FLAGGED_SQL),
    (ods.detections_flagged, ods.DETECTIONS_FLAGGED_SQL),
    (ods.locations_deduplicated, ods.LOCATIONS_DEDUPLICATED_SQL),
    (ods.detections_deduplicated, ods.DETECTIONS_DEDUPLICATED_SQL),
    (ods.location_duplicate_exceptions, ods.LOCATION_DUPLICATE_EXCEPTIONS_SQL),
    (ods.detection_duplicate_exceptions, ods.DETECTION_DUPLICATE_EXCEPTIONS_SQL),
    (ods.clean_ods, ods.CLEAN_ODS_SQL),
    (ods.detections_lookup_join, ods.DETECTIONS_LOOKUP_JOIN_SQL),
    (ods.lineitem_duplicate_flags, ods.LINEITEM_DUPLICATE_FLAGS_SQL),
    (ods.detections_unknown_location, ods.DETECTIONS_UNKNOWN_LOCATION_SQL),
    (ods.locations_without_detections, ods.LOCATIONS_WITHOUT_DETECTIONS_SQL),
    (reports.top_items_report, reports.TOP_ITEMS_REPORT_SQL),
    (reports.bottom_items_report, reports.BOTTOM_ITEMS_REPORT_SQL),
    (reports.count_by_location_item, reports.COUNT_BY_LOCATION_ITEM_SQL),
    (reports.ranked_location_items, reports.RANKED_LOCATION_ITEMS_SQL),
    (reports.ods_count_by_camera, reports.ODS_COUNT_BY_CAMERA_SQL),
    (reports.top_items_per_location, reports.TOP_ITEMS_PER_LOCATION_SQL),
    (reports.top_locations_by_detections, reports.TOP_LOCATIONS_BY_DETECTIONS_SQL),
    (reports.top_cameras_by_detections, reports.TOP_CAMERAS_BY_DETECTIONS_SQL),
    (reports.item_share_per_location, reports.ITEM_SHARE_PER_LOCATION_SQL),
    (reports.location_item_rollup, reports.LOCATION_ITEM_ROLLUP_SQL),
    (reports.counts_by_location_id, reports.COUNTS_BY_LOCATION_ID_SQL),
    (analytics.daily_item_counts, analytics.DAILY_ITEM_COUNTS_SQL),
    (analytics.hourly_location_counts, analytics.HOURLY_LOCATION_COUNTS_SQL),
    (analytics.weekly_item_trend, analytics.WEEKLY_ITEM_TREND_SQL),
    (analytics.distinct_items_per_location, analytics.DISTINCT_ITEMS_PER_LOCATION_SQL),
    (analytics.camera_first_last_seen, analytics.CAMERA_FIRST_LAST_SEEN_SQL),
    (analytics.camera_activity_gaps, analytics.CAMERA_ACTIVITY_GAPS_SQL),
    (analytics.camera_sessions, analytics.CAMERA_SESSIONS_SQL),
    (analytics.detection_rate_anomalies, analytics.DETECTION_RATE_ANOMALIES_SQL),
    (analytics.co_occurring_items, analytics.CO_OCCURRING_ITEMS_SQL),
    (analytics.item_transitions_per_camera, analytics.ITEM_TRANSITIONS_PER_CAMERA_SQL),
    (cameras.cameras_deduplicated, cameras.CAMERAS_DEDUPLICATED_SQL),
    (cameras.ods_with_camera, cameras.ODS_WITH_CAMERA_SQL),
    (cameras.camera_location_mismatch, cameras.CAMERA_LOCATION_MISMATCH_SQL),
    (cameras.detections_by_camera_status, cameras.DETECTIONS_BY_CAMERA_STATUS_SQL),
    (cameras.detections_before_install, cameras.DETECTIONS_BEFORE_INSTALL_SQL),
    (cameras.location_components_via_cameras, cameras.LOCATION_COMPONENTS_VIA_CAMERAS_SQL),
    (master.master_upsert_from_changes, master.MASTER_UPSERT_FROM_CHANGES_SQL),
    (master.location_history_scd2, master.LOCATION_HISTORY_SCD2_SQL),
    (master.ods_as_of_location_name, master.ODS_AS_OF_LOCATION_NAME_SQL),
    (master.resolve_location_merges, master.RESOLVE_LOCATION_MERGES_SQL),
    (master.top_items_report_current_names, master.TOP_ITEMS_REPORT_CURRENT_NAMES_SQL),
    (quality.location_name_conflicts, quality.LOCATION_NAME_CONFLICTS_SQL),
    (quality.duplicate_summary, quality.DUPLICATE_SUMMARY_SQL),
    (quality.location_ids_sharing_name, quality.LOCATION_IDS_SHARING_NAME_SQL),
    (quality.location_key_skew_report, quality.LOCATION_KEY_SKEW_REPORT_SQL),
    (landing.coerce_landing_with_defaults, landing.COERCE_LANDING_WITH_DEFAULTS_SQL),
    (landing.landing_ingest_detections, landing.LANDING_INGEST_DETECTIONS_SQL),
    (landing.landing_quarantine, landing.LANDING_QUARANTINE_SQL),
    (landing.landing_redelivery_report, landing.LANDING_REDELIVERY_REPORT_SQL),
    (landing.late_arrivals_landing, landing.LATE_ARRIVALS_LANDING_SQL),
    (landing.verified_share_by_location, landing.VERIFIED_SHARE_BY_LOCATION_SQL),
    (landing.confidence_by_item, landing.CONFIDENCE_BY_ITEM_SQL),
    (reports.returned_parts_report, reports.RETURNED_PARTS_REPORT_SQL),
    (cameras.location_quality_scorecard, cameras.LOCATION_QUALITY_SCORECARD_SQL),
    (cameras.detections_camera_as_of, cameras.DETECTIONS_CAMERA_AS_OF_SQL),
    (master.master_change_impact, master.MASTER_CHANGE_IMPACT_SQL),
    (master.ods_refresh_location_names, master.ODS_REFRESH_LOCATION_NAMES_SQL),
    (nightly.nightly_report_run, nightly.NIGHTLY_REPORT_RUN_SQL),
    (reports.daily_top_items_report, reports.DAILY_TOP_ITEMS_REPORT_SQL),
    (cameras.camera_status_clean_counts, cameras.CAMERA_STATUS_CLEAN_COUNTS_SQL),
    (landing.camera_score_check, landing.CAMERA_SCORE_CHECK_SQL),
    (nightly.nightly_store_changes, nightly.NIGHTLY_STORE_CHANGES_SQL),
    (activity.overlapping_camera_sessions, activity.OVERLAPPING_CAMERA_SESSIONS_SQL),
    (activity.item_sequence_matches, activity.ITEM_SEQUENCE_MATCHES_SQL),
    (activity.feed_camera_silence, activity.FEED_CAMERA_SILENCE_SQL),
    (activity.detections_trailing_day, activity.DETECTIONS_TRAILING_DAY_SQL),
    (history.location_history_as_known, history.LOCATION_HISTORY_AS_KNOWN_SQL),
    (analytics.item_association_rules, analytics.ITEM_ASSOCIATION_RULES_SQL),
    (cameras.ods_unknown_locations_repaired, cameras.ODS_UNKNOWN_LOCATIONS_REPAIRED_SQL),
    (profiles.input_profile, profiles.INPUT_PROFILE_SQL),
    (configured.configured_reports_run, configured.CONFIGURED_REPORTS_RUN_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    tables_dir = data_dir(sf)
    assert_same(job(spark, tables_dir), sql, tables_dir)
