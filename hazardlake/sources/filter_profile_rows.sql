-- Profile rows with an optionally signed integer year and a non-empty country.
SELECT resource_name, year, country, iso3, type_name, subtype_name, total_deaths, total_affected,
       damage_adjusted_usd, damage_original_usd, CAST(trim(year) AS INTEGER) AS year_num
FROM country_profiles
WHERE regexp_full_match(trim(year), '[+-]?[0-9]+') AND country IS NOT NULL AND country <> ''
