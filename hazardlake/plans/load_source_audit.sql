-- One lineage row per processed staging row, success or error.
SELECT staging_id AS source_record_id, source_event_id AS staging_event_id, source_name, raw_json AS raw_data,
       CASE WHEN event_time IS NULL THEN 'error' ELSE 'processed' END AS processing_status,
       CASE WHEN event_time IS NULL THEN 'null_event_time' END AS error_message
FROM raw_events r WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.staging_id = r.staging_id)
