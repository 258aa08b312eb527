-- Per pending staging row: outcome, reason and the cleaned fact columns (null for rejected rows).
SELECT staging_id,
  CASE WHEN event_time IS NULL THEN 'error' ELSE 'success' END AS status,
  CASE WHEN event_time IS NULL THEN 'null_event_time' END AS reject_reason,
  CASE WHEN event_time IS NOT NULL THEN staging_id END AS event_id,
  event_time,
  CAST(date_trunc('month', event_time) AS DATE) AS event_month,
  CASE WHEN event_time IS NOT NULL THEN CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami|volcano|volcanic|eruption|landslide|mudslide') THEN 'Geophysical'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Meteorological'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Hydrological'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry|fire') THEN 'Climatological'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Meteorological'
       ELSE 'Unknown' END END AS disaster_group,
  CASE WHEN event_time IS NOT NULL THEN CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami') THEN 'Earthquake'
       WHEN regexp_matches(lower(disaster_type), 'volcano|volcanic|eruption') THEN 'Volcano'
       WHEN regexp_matches(lower(disaster_type), 'landslide|mudslide') THEN 'Mass Movement'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Storm'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Flood'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry') THEN 'Drought'
       WHEN contains(lower(disaster_type), 'fire') THEN 'Wildfire'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Extreme Temperature'
       ELSE disaster_type END END AS disaster_type,
  CASE WHEN event_time IS NOT NULL THEN CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN NULL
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
       ELSE NULL END END AS disaster_subtype,
  CASE WHEN event_time IS NOT NULL THEN fatalities END AS fatalities_total,
  CASE WHEN event_time IS NOT NULL THEN CASE WHEN economic_loss IS NULL OR economic_loss IN ('', 'None', 'nan') THEN NULL WHEN regexp_full_match(CASE WHEN right(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), 1) IN ('K', 'M', 'B') THEN regexp_replace(left(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), length(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g'))) - 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g') ELSE upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(CAST(CASE WHEN right(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), 1) IN ('K', 'M', 'B') THEN regexp_replace(left(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), length(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g'))) - 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g') ELSE upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) END AS DOUBLE) * CASE right(upper(regexp_replace(economic_loss, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END::DOUBLE) AS BIGINT) END END AS economic_loss_usd,
  CASE WHEN event_time IS NOT NULL THEN affected END AS affected_total,
  CASE WHEN event_time IS NOT NULL THEN magnitude_value END AS magnitude,
  CASE WHEN event_time IS NOT NULL THEN CASE WHEN magnitude_value IS NOT NULL AND magnitude_value <> 0 AND (magnitude_unit IS NULL OR magnitude_unit = '')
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
       ELSE magnitude_unit END END AS magnitude_unit,
  CASE WHEN event_time IS NOT NULL THEN TRUE END AS is_master_event
FROM raw_events r WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.staging_id = r.staging_id)
