-- Ordered substring rules on the lower-cased type text; the first rule that matches wins.
SELECT staging_id,
  CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami|volcano|volcanic|eruption|landslide|mudslide') THEN 'Geophysical'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Meteorological'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Hydrological'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry|fire') THEN 'Climatological'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Meteorological'
       ELSE 'Unknown' END AS disaster_group,
  CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami') THEN 'Earthquake'
       WHEN regexp_matches(lower(disaster_type), 'volcano|volcanic|eruption') THEN 'Volcano'
       WHEN regexp_matches(lower(disaster_type), 'landslide|mudslide') THEN 'Mass Movement'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Storm'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Flood'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry') THEN 'Drought'
       WHEN contains(lower(disaster_type), 'fire') THEN 'Wildfire'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Extreme Temperature'
       ELSE disaster_type END AS disaster_type,
  CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN NULL
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor') THEN 'Ground Shaking'
       WHEN contains(lower(disaster_type), 'tsunami') THEN 'Tsunami'
       WHEN regexp_matches(lower(disaster_type), 'volcano|volcanic|eruption') THEN 'Volcanic Activity'
       WHEN regexp_matches(lower(disaster_type), 'landslide|mudslide') THEN 'Landslide'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon') THEN 'Tropical Cyclone'
       WHEN regexp_matches(lower(disaster_type), 'tornado|twister') THEN 'Tornado'
       WHEN contains(lower(disaster_type), 'storm') THEN 'Severe Storm'
       WHEN contains(lower(disaster_type), 'flood') THEN
            CASE WHEN contains(lower(disaster_type), 'flash') THEN 'Flash Flood'
                 WHEN contains(lower(disaster_type), 'coastal') THEN 'Coastal Flood' ELSE 'Riverine Flood' END
       WHEN regexp_matches(lower(disaster_type), 'drought|dry|fire') THEN NULL
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat') THEN 'Heat Wave'
       WHEN regexp_matches(lower(disaster_type), 'cold wave|extreme cold|freeze') THEN 'Cold Wave'
       ELSE NULL END AS disaster_subtype
FROM raw_events
