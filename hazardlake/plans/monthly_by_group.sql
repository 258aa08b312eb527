-- Events, deaths and parsed losses per UTC calendar month and classified disaster group.
WITH facts AS (
    SELECT staging_id, event_time, fatalities, economic_loss,
           CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
                WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami|volcano|volcanic|eruption|landslide|mudslide') THEN 'Geophysical'
                WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Meteorological'
                WHEN contains(lower(disaster_type), 'flood') THEN 'Hydrological'
                WHEN regexp_matches(lower(disaster_type), 'drought|dry|fire') THEN 'Climatological'
                WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Meteorological'
                ELSE 'Unknown' END AS disaster_group
    FROM raw_events WHERE event_time IS NOT NULL
), losses AS (
    SELECT *, upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) AS c FROM facts
), parsed AS (
    SELECT *, CASE WHEN right(c, 1) IN ('K', 'M', 'B')
                   THEN regexp_replace(left(c, length(c) - 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')
                   ELSE c END AS num,
              CASE right(c, 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END::DOUBLE AS mult
    FROM losses
), valued AS (
    SELECT *, CASE WHEN economic_loss IS NULL OR economic_loss IN ('', 'None', 'nan') THEN NULL
                   WHEN regexp_full_match(num, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(trunc(CAST(num AS DOUBLE) * mult) AS BIGINT) END AS loss_usd
    FROM parsed
)
SELECT date_trunc('month', event_time) AS time_bucket, disaster_group,
       count(*)::BIGINT AS event_count,
       coalesce(sum(fatalities), 0)::BIGINT AS total_fatalities,
       coalesce(sum(loss_usd), 0)::BIGINT AS total_economic_loss
FROM valued GROUP BY 1, 2 ORDER BY 1, 2
