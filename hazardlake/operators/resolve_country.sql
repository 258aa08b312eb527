-- ISO3 country of the best gazetteer row of the normalised place name.
WITH top AS (
  SELECT k, latitude AS glat, longitude AS glon, country_iso2 AS giso2 FROM (
    SELECT lower(regexp_replace(regexp_extract(name, '^([^,(]*)', 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) AS k, latitude, longitude, country_iso2, importance FROM gazetteer)
  WHERE k <> ''
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY importance DESC, latitude, longitude) = 1
), r AS (
  SELECT staging_id, lower(regexp_replace(regexp_extract(location_text, '^([^,(]*)', 1), '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')) AS k FROM raw_events
)
SELECT staging_id, c.country_iso3
FROM r LEFT JOIN top USING (k) LEFT JOIN country_codes c ON c.country_iso2 = upper(top.giso2)
