-- Whole dollars from free-text losses: optional K/M/B suffix, double product truncated toward zero.
WITH cleaned AS (
    SELECT staging_id, economic_loss AS original,
           upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) AS c
    FROM raw_events
), split AS (
    SELECT staging_id, original,
           CASE WHEN right(c, 1) IN ('K', 'M', 'B')
                THEN regexp_replace(left(c, length(c) - 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')
                ELSE c END AS num,
           CASE right(c, 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END::DOUBLE AS mult
    FROM cleaned
)
SELECT staging_id,
       CASE WHEN original IS NULL OR original IN ('', 'None', 'nan') THEN NULL
            WHEN regexp_full_match(num, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trunc(CAST(num AS DOUBLE) * mult) AS BIGINT) END AS economic_loss_usd
FROM split
