"""Every job with expected-result SQL returns exactly what the SQL states, on two table sets."""

import os

import pytest

from keyfold.plans import (
    batches,
    evolving,
    full_images,
    history,
    inspection,
    log_health,
    metrics,
    reconcile,
    repair,
    replication,
    schemas,
    snapshots,
    streams,
)

from .sql_check import duck, duck_result, rows, spark_result

CASES = [
    (evolving.replicate_evolving_schema, evolving.EVOLVING_REPLICA_SQL),
    (repair.backfill_late_start, repair.BACKFILLED_SQL),
    (repair.purge_deleted_customers, repair.PURGED_LOG_SQL),
    (repair.recover_unreadable_keys, repair.RECOVERED_SQL),
    (repair.undo_faulty_changes, repair.UNDONE_SQL),
    (snapshots.customer_daily_snapshots, snapshots.DAILY_SNAPSHOTS_SQL),
    (replication.changed_rows_since_batch, replication.CHANGED_ROWS_SINCE_SECOND_BATCH_SQL),
    (batches.commit_delay_by_batch, batches.COMMIT_DELAY_SQL),
    (replication.replicate_soft_delete, replication.SOFT_DELETE_REPLICA_SQL),
    (replication.upsert_whole_log, replication.SOFT_DELETE_REPLICA_SQL),
    (replication.compact_replica, replication.SOFT_DELETE_REPLICA_SQL),
    (replication.replicate_with_compaction, replication.SOFT_DELETE_REPLICA_SQL),
    (replication.fail_and_replay, replication.SOFT_DELETE_REPLICA_SQL),
    (replication.changed_rows_last_batch, replication.CHANGED_ROWS_LAST_BATCH_SQL),
    (replication.live_customers, replication.LIVE_CUSTOMERS_SQL),
    (replication.deleted_keys, replication.DELETED_KEYS_SQL),
    (replication.replicate_hard_delete, replication.HARD_DELETE_REPLICA_SQL),
    (replication.replicate_by_source_time, replication.SOURCE_TIME_REPLICA_SQL),
    (replication.replicate_ignore_deletes, replication.IGNORE_DELETES_REPLICA_SQL),
    (replication.replicate_by_op, replication.BY_OP_REPLICA_SQL),
    (replication.replica_as_of_batch, replication.REPLICA_AS_OF_SECOND_BATCH_SQL),
    (replication.continue_on_error, replication.REPLICA_WITHOUT_THIRD_BATCH_SQL),
    (replication.replicate_guarded, replication.GUARDED_REPLICA_SQL),
    (replication.merge_log_into_replica, replication.MERGED_REPLICA_SQL),
    (full_images.replicate_after_images, full_images.AFTER_IMAGE_REPLICA_SQL),
    (full_images.replicate_all_shards, full_images.ALL_SHARDS_SQL),
    (full_images.changed_columns_per_update, full_images.CHANGED_COLUMNS_SQL),
    (full_images.before_after_consistency, full_images.BEFORE_AFTER_CONSISTENCY_SQL),
    (reconcile.reconcile_replica_with_log, reconcile.RECONCILE_SQL),
    (inspection.inspect_changes, inspection.INSPECT_CHANGES_SQL),
    (inspection.decode_key_signed, inspection.DECODED_KEYS_SIGNED_SQL),
    (inspection.decode_key_scaled, inspection.DECODED_KEYS_SCALED_SQL),
    (inspection.filter_ops, inspection.FILTER_OPS_SQL),
    (inspection.filter_not_deleted, inspection.FILTER_NOT_DELETED_SQL),
    (inspection.source_from_latest, inspection.SOURCE_FROM_LATEST_SQL),
    (history.key_version_history, history.KEY_VERSION_HISTORY_SQL),
    (history.reinserted_keys, history.REINSERTED_KEYS_SQL),
    (history.late_change_report, history.LATE_CHANGE_REPORT_SQL),
    (history.top_changed_keys, history.TOP_CHANGED_KEYS_SQL),
    (history.new_customers_daily, history.NEW_CUSTOMERS_DAILY_SQL),
    (batches.batch_change_summary, batches.BATCH_CHANGE_SUMMARY_SQL),
    (batches.null_key_counts_by_batch, batches.NULL_KEY_COUNTS_BY_BATCH_SQL),
    (batches.replica_size_by_batch, batches.REPLICA_SIZE_BY_BATCH_SQL),
    (batches.batch_preview, batches.BATCH_PREVIEW_SQL),
    (log_health.duplicate_delivery_report, log_health.DUPLICATE_DELIVERY_REPORT_SQL),
    (log_health.dedupe_replayed_changes, log_health.DEDUPED_LOG_SQL),
    (log_health.offset_gap_check, log_health.OFFSET_GAPS_SQL),
    (log_health.partition_skew_report, log_health.PARTITION_SKEW_SQL),
    (log_health.key_partition_check, log_health.KEY_PARTITION_CHECK_SQL),
    (log_health.message_size_profile, log_health.MESSAGE_SIZE_PROFILE_SQL),
    (log_health.compacted_log_view, log_health.COMPACTED_LOG_SQL),
    (log_health.quarantine_bad_messages, log_health.QUARANTINE_SQL),
    (metrics.change_counts_by_day_op, metrics.CHANGE_COUNTS_BY_DAY_OP_SQL),
    (metrics.replication_lag_daily, metrics.REPLICATION_LAG_DAILY_SQL),
    (schemas.schema_diff, schemas.SCHEMA_DIFF_SQL),
    (schemas.create_keyed_table, schemas.CREATED_TABLE_LAYOUT_SQL),
    (schemas.payload_field_profile, schemas.PAYLOAD_FIELD_PROFILE_SQL),
    (schemas.schema_drift_report, schemas.SCHEMA_DRIFT_SQL),
    (streams.change_rate_windows, streams.CHANGE_RATE_WINDOWS_SQL),
    (streams.archive_changes_by_day, streams.ARCHIVE_SQL),
    (inspection.source_from_earliest, inspection.SOURCE_FROM_EARLIEST_SQL),
    (inspection.value_to_text, inspection.VALUE_TEXT_SQL),
    (schemas.sample_messages, schemas.SAMPLE_MESSAGES_SQL),
    (inspection.project_display, inspection.PROJECT_DISPLAY_SQL),
    (inspection.project_sink_columns, inspection.PROJECT_SINK_COLUMNS_SQL),
    (inspection.project_business_columns, inspection.PROJECT_BUSINESS_COLUMNS_SQL),
    (inspection.decode_key_binary, inspection.DECODE_KEY_BINARY_SQL),
    (inspection.decode_key_sql, inspection.DECODE_KEY_SQL_FUNCTION_SQL),
    (inspection.decode_key_base64, inspection.DECODE_KEY_BASE64_SQL),
    (schemas.schema_guard, schemas.SCHEMA_GUARD_SQL),
    (batches.batch_row_counts, batches.BATCH_ROW_COUNTS_SQL),
    (batches.skip_empty_batch, batches.SKIPPED_EMPTY_BATCHES_SQL),
    (inspection.table_scan, replication.EXISTING_TABLE_SQL),
    (inspection.parse_wrapped, inspection.PARSED_WRAPPED_SQL),
    (inspection.parse_bare, inspection.PARSED_BARE_SQL),
    (inspection.parse_after_image, inspection.PARSED_AFTER_IMAGES_SQL),
    (inspection.decode_key_if_present, inspection.AFTER_IMAGES_WITH_KEY_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, table_set, job, sql):
    tables = os.path.join(data_root, table_set)
    got_cols, got = spark_result(job(spark, tables))
    want_cols, want = duck_result(duck(tables), sql)
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols]
    assert rows(got) == rows(want)
