-- Unit of a non-zero magnitude without one, from the classified type; otherwise the given unit.
WITH c AS (
  SELECT staging_id, magnitude_value, magnitude_unit,
    lower(CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami') THEN 'Earthquake'
       WHEN regexp_matches(lower(disaster_type), 'volcano|volcanic|eruption') THEN 'Volcano'
       WHEN regexp_matches(lower(disaster_type), 'landslide|mudslide') THEN 'Mass Movement'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Storm'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Flood'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry') THEN 'Drought'
       WHEN contains(lower(disaster_type), 'fire') THEN 'Wildfire'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Extreme Temperature'
       ELSE disaster_type END) AS t
  FROM raw_events
)
SELECT staging_id, magnitude_value,
  CASE WHEN magnitude_value IS NOT NULL AND magnitude_value <> 0 AND (magnitude_unit IS NULL OR magnitude_unit = '')
       THEN CASE WHEN contains(t, 'earthquake') THEN 'Richter'
                 WHEN contains(t, 'storm') OR contains(t, 'wind') THEN 'km/h'
                 WHEN contains(t, 'flood') THEN 'm' ELSE 'unknown' END
       ELSE magnitude_unit END AS magnitude_unit
FROM c
