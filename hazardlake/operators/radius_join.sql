-- Smallest known-location id within 1,000 m of each geocoded report point (brute force).
WITH top AS (
  SELECT k, latitude AS glat, longitude AS glon, country_iso2 AS giso2 FROM (
    SELECT lower(regexp_replace(regexp_extract(name, '^([^,(]*)', 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) AS k, latitude, longitude, country_iso2, importance FROM gazetteer)
  WHERE k <> ''
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY importance DESC, latitude, longitude) = 1
), r AS (
  SELECT staging_id, latitude, longitude, lower(regexp_replace(regexp_extract(location_text, '^([^,(]*)', 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) AS k FROM raw_events
), p AS (
  SELECT staging_id,
    CASE WHEN (latitude IS NULL OR longitude IS NULL) AND top.glat IS NOT NULL THEN top.glat ELSE latitude END AS latitude,
    CASE WHEN (latitude IS NULL OR longitude IS NULL) AND top.glat IS NOT NULL THEN top.glon ELSE longitude END AS longitude
  FROM r LEFT JOIN top USING (k)
), locs AS (
  SELECT row_number() OVER (ORDER BY latitude, longitude) - 1 AS location_id, latitude, longitude
  FROM (SELECT DISTINCT latitude, longitude FROM gazetteer)
), pts AS (SELECT DISTINCT latitude, longitude FROM p WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
m AS (
  SELECT pts.latitude, pts.longitude, l.location_id, 2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(l.latitude) - radians(pts.latitude)) / 2), 2) + cos(radians(pts.latitude)) * cos(radians(l.latitude)) * pow(sin((radians(l.longitude) - radians(pts.longitude)) / 2), 2))))) AS d
  FROM pts JOIN locs l ON abs(l.latitude - pts.latitude) <= 0.01
), best AS (
  SELECT latitude, longitude, arg_min(location_id, location_id) AS location_id, arg_min(d, location_id) AS distance_m
  FROM m WHERE d <= 1000 GROUP BY 1, 2
)
SELECT p.staging_id, CAST(best.location_id AS BIGINT) AS location_id, best.distance_m
FROM p LEFT JOIN best USING (latitude, longitude)
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
