"""Reference SQL of the jobs whose result plain SQL can state, keyed by job name."""

from __future__ import annotations

from migaudit.plans import catalog, changed_ranges, live, postings, reconcile, scorecard


def reference_sql() -> dict[str, str]:
    return {
        "catalog_tables": catalog.CATALOG_TABLES_SQL,
        "catalog_union": catalog.CATALOG_UNION_SQL,
        "column_definitions": catalog.COLUMN_DEFINITIONS_SQL,
        "table_summary": catalog.TABLE_SUMMARY_SQL,
        "catalog_compare": catalog.CATALOG_COMPARE_SQL,
        "catalog_compare_by_name": catalog.CATALOG_COMPARE_BY_NAME_SQL,
        "common_date_columns": catalog.COMMON_DATE_COLUMNS_SQL,
        "date_column_pick": catalog.DATE_COLUMN_PICK_SQL,
        "date_column_matches": catalog.DATE_COLUMN_MATCHES_SQL,
        "table_row_counts": catalog.TABLE_ROW_COUNTS_SQL,
        "csv_export_load": "SELECT * FROM source_columns",
        "profile_normalize": reconcile.PROFILE_NORMALIZE_SQL,
        "migration_reconciliation": reconcile.MIGRATION_RECONCILIATION_SQL,
        "migration_reconciliation_daily": reconcile.MIGRATION_RECONCILIATION_DAILY_SQL,
        "catalog_export_validate": reconcile.CATALOG_EXPORT_VALIDATE_SQL,
        "value_profile": postings.VALUE_PROFILE_SQL,
        "value_profile_all": postings.VALUE_PROFILE_ALL_SQL,
        "postings_profile_compare": postings.POSTINGS_PROFILE_COMPARE_SQL,
        "postings_daily_compare": postings.POSTINGS_DAILY_COMPARE_SQL,
        "migrated_postings_stream_check": postings.POSTINGS_DAILY_COMPARE_SQL,
        "postings_key_check": postings.POSTINGS_KEY_CHECK_SQL,
        "postings_diff": postings.POSTINGS_DIFF_SQL,
        "migration_repair": live.MIGRATION_REPAIR_SQL,
        "postings_changed_ranges": changed_ranges.POSTINGS_CHANGED_RANGES_SQL,
        "migration_scorecard": scorecard.MIGRATION_SCORECARD_SQL,
        "postings_diff_summary": postings.POSTINGS_DIFF_SUMMARY_SQL,
    }
