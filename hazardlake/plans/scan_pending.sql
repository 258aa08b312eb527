-- Staging rows whose id is absent from the ledger.
SELECT * FROM raw_events r WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.staging_id = r.staging_id)
