-- Location label, type label and country-year id of every valid profile row.
WITH v AS (
  SELECT *, CAST(trim(year) AS INTEGER) AS year_num FROM country_profiles
  WHERE regexp_full_match(trim(year), '[+-]?[0-9]+') AND country IS NOT NULL AND country <> ''
)
SELECT resource_name, year_num,
  CASE WHEN iso3 IS NULL OR trim(iso3) = '' THEN country ELSE country || ' (' || iso3 || ')' END AS location_text,
  CASE WHEN type_name IS NULL OR trim(type_name) = '' THEN 'Unknown'
       WHEN subtype_name IS NULL OR trim(subtype_name) = '' THEN type_name
       ELSE type_name || ' - ' || subtype_name END AS type_label,
  'EMDAT-' || CASE WHEN iso3 IS NULL OR trim(iso3) = '' THEN 'UNK' ELSE iso3 END || '-' || CAST(year_num AS VARCHAR) || '-'
    || CASE WHEN type_name IS NULL OR trim(type_name) = '' THEN 'UNK' ELSE upper(substr(type_name, 1, 3)) END AS source_event_id
FROM v
