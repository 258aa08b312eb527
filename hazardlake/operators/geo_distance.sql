-- Haversine metres from each report's own point to its gazetteer point.
WITH top AS (
  SELECT k, latitude AS glat, longitude AS glon, country_iso2 AS giso2 FROM (
    SELECT lower(regexp_replace(regexp_extract(name, '^([^,(]*)', 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) AS k, latitude, longitude, country_iso2, importance FROM gazetteer)
  WHERE k <> ''
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY importance DESC, latitude, longitude) = 1
), r AS (
  SELECT staging_id, latitude, longitude, lower(regexp_replace(regexp_extract(location_text, '^([^,(]*)', 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) AS k FROM raw_events
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), j AS (SELECT r.staging_id, r.latitude, r.longitude, top.glat, top.glon FROM r JOIN top USING (k))
SELECT staging_id, 2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(g.latitude) - radians(j.latitude)) / 2), 2) + cos(radians(j.latitude)) * cos(radians(g.latitude)) * pow(sin((radians(g.longitude) - radians(j.longitude)) / 2), 2))))) AS distance_m
FROM j, LATERAL (SELECT j.glat AS latitude, j.glon AS longitude) g
