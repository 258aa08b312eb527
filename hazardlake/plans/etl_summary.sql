-- Per ledger batch: outcome counts, distinct ids, ids seen in an earlier batch, time span.
WITH firsts AS (SELECT staging_id, min(batch_id) AS first_batch FROM load_ledger GROUP BY 1)
SELECT l.batch_id,
       count(*) FILTER (WHERE status = 'success') AS success_count,
       count(*) FILTER (WHERE status = 'error') AS error_count,
       count(*) AS row_count,
       count(DISTINCT l.staging_id) AS distinct_staging_ids,
       count(DISTINCT CASE WHEN f.first_batch < l.batch_id THEN l.staging_id END) AS retried,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM load_ledger l JOIN firsts f USING (staging_id)
GROUP BY l.batch_id ORDER BY l.batch_id
