-- Every report with an event time is a master fact; no date or group filter by default.
SELECT staging_id AS event_id, event_time, CAST(date_trunc('month', event_time) AS DATE) AS event_month,
       CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami|volcano|volcanic|eruption|landslide|mudslide') THEN 'Geophysical'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Meteorological'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Hydrological'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry|fire') THEN 'Climatological'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Meteorological'
       ELSE 'Unknown' END AS disaster_group
FROM raw_events WHERE event_time IS NOT NULL
