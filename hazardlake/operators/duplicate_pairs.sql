-- Every pair of matchable reports of one classified type within 48 hours and 100 km (brute force).
WITH top AS (
  SELECT k, latitude AS glat, longitude AS glon, country_iso2 AS giso2 FROM (
    SELECT lower(regexp_replace(regexp_extract(name, '^([^,(]*)', 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) AS k, latitude, longitude, country_iso2, importance FROM gazetteer)
  WHERE k <> ''
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY importance DESC, latitude, longitude) = 1
), r AS (
  SELECT staging_id AS event_id, event_time, source_name, latitude, longitude, CASE WHEN disaster_type IS NULL OR disaster_type = '' THEN 'Unknown'
       WHEN regexp_matches(lower(disaster_type), 'earthquake|seismic|tremor|tsunami') THEN 'Earthquake'
       WHEN regexp_matches(lower(disaster_type), 'volcano|volcanic|eruption') THEN 'Volcano'
       WHEN regexp_matches(lower(disaster_type), 'landslide|mudslide') THEN 'Mass Movement'
       WHEN regexp_matches(lower(disaster_type), 'cyclone|hurricane|typhoon|tornado|twister|storm') THEN 'Storm'
       WHEN contains(lower(disaster_type), 'flood') THEN 'Flood'
       WHEN regexp_matches(lower(disaster_type), 'drought|dry') THEN 'Drought'
       WHEN contains(lower(disaster_type), 'fire') THEN 'Wildfire'
       WHEN regexp_matches(lower(disaster_type), 'heat wave|extreme heat|cold wave|extreme cold|freeze') THEN 'Extreme Temperature'
       ELSE disaster_type END AS ctype,
         lower(regexp_replace(regexp_extract(location_text, '^([^,(]*)', 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) AS k
  FROM raw_events WHERE event_time IS NOT NULL
), c AS (
  SELECT event_id, event_time, ctype,
    CASE WHEN (latitude IS NULL OR longitude IS NULL) AND top.glat IS NOT NULL THEN top.glat ELSE latitude END AS latitude,
    CASE WHEN (latitude IS NULL OR longitude IS NULL) AND top.glat IS NOT NULL THEN top.glon ELSE longitude END AS longitude
  FROM r LEFT JOIN top USING (k) WHERE source_name <> 'EM-DAT-HDX'
), cc AS (SELECT * FROM c WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.event_id AS event_id_a, b.event_id AS event_id_b,
         abs(epoch_us(a.event_time) - epoch_us(b.event_time)) / 3600000000.0 AS hours_apart,
         2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))) AS distance_m
  FROM cc a JOIN cc b ON a.ctype = b.ctype AND a.event_id < b.event_id
   AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 48 * 3600000000
)
SELECT * FROM pairs WHERE distance_m <= 100000
