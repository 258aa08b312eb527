-- Headline totals over every report with an event time.
WITH f AS (
  SELECT fatalities, affected, economic_loss,
         upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) AS c
  FROM raw_events WHERE event_time IS NOT NULL
), p AS (
  SELECT *, CASE WHEN right(c, 1) IN ('K', 'M', 'B')
                 THEN regexp_replace(left(c, length(c) - 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g') ELSE c END AS num,
            CASE right(c, 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END::DOUBLE AS mult
  FROM f
), v AS (
  SELECT *, CASE WHEN economic_loss IS NULL OR economic_loss IN ('', 'None', 'nan') THEN NULL
                 WHEN regexp_full_match(num, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trunc(CAST(num AS DOUBLE) * mult) AS BIGINT) END AS loss
  FROM p
)
SELECT count(*)::BIGINT AS total_events, coalesce(sum(fatalities), 0)::BIGINT AS total_fatalities,
       coalesce(sum(loss), 0)::BIGINT AS total_economic_loss, coalesce(sum(affected), 0)::BIGINT AS total_affected
FROM v
