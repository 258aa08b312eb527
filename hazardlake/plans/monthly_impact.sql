-- Monthly fatalities and parsed losses across all groups, loss also in billions.
WITH f AS (
  SELECT date_trunc('month', event_time) AS time_bucket, fatalities, CASE WHEN economic_loss IS NULL OR economic_loss IN ('', 'None', 'nan') THEN NULL WHEN regexp_full_match(CASE WHEN right(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), 1) IN ('K', 'M', 'B') THEN regexp_replace(left(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), length(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g'))) - 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g') ELSE upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(CAST(CASE WHEN right(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), 1) IN ('K', 'M', 'B') THEN regexp_replace(left(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), length(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g'))) - 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g') ELSE upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) END AS DOUBLE) * CASE right(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END::DOUBLE) AS BIGINT) END AS l
  FROM raw_events WHERE event_time IS NOT NULL
)
SELECT time_bucket, coalesce(sum(fatalities), 0)::BIGINT AS total_fatalities, coalesce(sum(l), 0)::BIGINT AS total_economic_loss,
       coalesce(sum(l), 0)::DOUBLE / 1e9 AS economic_loss_billions
FROM f GROUP BY 1 ORDER BY 1
