-- Each loaded fact linked to its own audit row with weight 1.0.
SELECT staging_id AS event_id, event_time, staging_id AS source_record_id, 1.0::DOUBLE AS contribution_weight
FROM raw_events r WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.staging_id = r.staging_id) AND event_time IS NOT NULL
