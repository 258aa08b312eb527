-- Ledger state after one run: pending rows gain one row with the run's outcome.
WITH before AS (
  SELECT staging_id, count(*) AS n, arg_max(status, (processed_at, batch_id)) AS last_status
  FROM load_ledger GROUP BY staging_id
)
SELECT r.staging_id, b.staging_id IS NULL AS was_pending,
       CASE WHEN b.staging_id IS NULL THEN CASE WHEN r.event_time IS NULL THEN 'error' ELSE 'success' END
            ELSE b.last_status END AS status,
       CAST(coalesce(b.n, 0) + CASE WHEN b.staging_id IS NULL THEN 1 ELSE 0 END AS BIGINT) AS ledger_rows
FROM raw_events r LEFT JOIN before b USING (staging_id)
