-- Headline totals as card text: thousands separators, loss in billions rounded half up.
WITH t AS (
  SELECT count(*)::BIGINT AS e, coalesce(sum(fatalities), 0)::BIGINT AS f, coalesce(sum(affected), 0)::BIGINT AS a,
         coalesce(sum(CASE WHEN economic_loss IS NULL OR economic_loss IN ('', 'None', 'nan') THEN NULL WHEN regexp_full_match(CASE WHEN right(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), 1) IN ('K', 'M', 'B') THEN regexp_replace(left(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), length(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g'))) - 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g') ELSE upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(CAST(CASE WHEN right(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), 1) IN ('K', 'M', 'B') THEN regexp_replace(left(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), length(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g'))) - 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g') ELSE upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) END AS DOUBLE) * CASE right(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END::DOUBLE) AS BIGINT) END), 0)::BIGINT AS l
  FROM raw_events WHERE event_time IS NOT NULL
)
SELECT format('{:,d}', e) AS total_events_text, format('{:,d}', f) AS total_fatalities_text,
       format('{:,d}', a) AS total_affected_text,
       CASE WHEN l > 0 THEN '$' || CAST(round(CAST(l AS DECIMAL(38, 0)) / 1000000000, 1) AS DECIMAL(38, 1)) || 'B'
            ELSE '$0' END AS economic_loss_text
FROM t
