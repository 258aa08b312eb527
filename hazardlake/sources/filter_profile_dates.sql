-- Valid profile rows with their 15 June date (no bounds given).
SELECT resource_name, country, type_name, CAST(trim(year) AS INTEGER) AS year_num,
       make_date(CAST(trim(year) AS INTEGER), 6, 15) AS event_date
FROM country_profiles
WHERE regexp_full_match(trim(year), '[+-]?[0-9]+') AND country IS NOT NULL AND country <> ''
