-- 'All', then every group of the seeded type dimension and of the classified reports, in code-point order.
WITH g AS (
  SELECT DISTINCT g FROM (
    SELECT CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami|volcano|volcanic|eruption|landslide|mudslide') THEN 'Geophysical'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Meteorological'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Hydrological'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry|fire') THEN 'Climatological'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Meteorological'
       ELSE 'Unknown' END AS g FROM raw_events
    UNION ALL SELECT unnest(['Geophysical', 'Meteorological', 'Hydrological', 'Climatological', 'Biological',
                             'Extraterrestrial'])
  )
)
SELECT 0 AS position, 'All' AS disaster_group
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY encode(g)) AS INTEGER), g FROM g
