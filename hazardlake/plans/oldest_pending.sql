-- The 1,000 oldest pending rows by (ingested_at, staging_id).
SELECT staging_id, ingested_at, CAST(row_number() OVER (ORDER BY ingested_at, staging_id) AS INTEGER) AS position
FROM raw_events r WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.staging_id = r.staging_id)
QUALIFY position <= 1000
