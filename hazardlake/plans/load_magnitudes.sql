-- One magnitude row per loaded fact with a magnitude value, never deduplicated.
SELECT staging_id AS magnitude_id, staging_id AS event_id, magnitude_value AS primary_value,
       CASE WHEN magnitude_value IS NOT NULL AND magnitude_value <> 0 AND (magnitude_unit IS NULL OR magnitude_unit = '')
       THEN CASE WHEN contains(lower(CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami') THEN 'Earthquake'
       WHEN regexp_matches(lower(disaster_type), 'volcano|volcanic|eruption') THEN 'Volcano'
       WHEN regexp_matches(lower(disaster_type), 'landslide|mudslide') THEN 'Mass Movement'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Storm'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Flood'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry') THEN 'Drought'
       WHEN contains(lower(disaster_type), 'fire') THEN 'Wildfire'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Extreme Temperature'
       ELSE disaster_type END), 'earthquake') THEN 'Richter'
                 WHEN contains(lower(CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami') THEN 'Earthquake'
       WHEN regexp_matches(lower(disaster_type), 'volcano|volcanic|eruption') THEN 'Volcano'
       WHEN regexp_matches(lower(disaster_type), 'landslide|mudslide') THEN 'Mass Movement'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Storm'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Flood'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry') THEN 'Drought'
       WHEN contains(lower(disaster_type), 'fire') THEN 'Wildfire'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Extreme Temperature'
       ELSE disaster_type END), 'storm') OR contains(lower(CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami') THEN 'Earthquake'
       WHEN regexp_matches(lower(disaster_type), 'volcano|volcanic|eruption') THEN 'Volcano'
       WHEN regexp_matches(lower(disaster_type), 'landslide|mudslide') THEN 'Mass Movement'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Storm'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Flood'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry') THEN 'Drought'
       WHEN contains(lower(disaster_type), 'fire') THEN 'Wildfire'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Extreme Temperature'
       ELSE disaster_type END), 'wind') THEN 'km/h'
                 WHEN contains(lower(CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami') THEN 'Earthquake'
       WHEN regexp_matches(lower(disaster_type), 'volcano|volcanic|eruption') THEN 'Volcano'
       WHEN regexp_matches(lower(disaster_type), 'landslide|mudslide') THEN 'Mass Movement'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Storm'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Flood'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry') THEN 'Drought'
       WHEN contains(lower(disaster_type), 'fire') THEN 'Wildfire'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Extreme Temperature'
       ELSE disaster_type END), 'flood') THEN 'm' ELSE 'unknown' END
       ELSE magnitude_unit END AS primary_unit, CAST(NULL AS DOUBLE) AS secondary_value, CAST(NULL AS VARCHAR) AS secondary_unit
FROM raw_events r WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.staging_id = r.staging_id) AND event_time IS NOT NULL AND magnitude_value IS NOT NULL
