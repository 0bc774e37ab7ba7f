-- Inventory rows with element descriptions.
WITH inventory AS (
  SELECT DISTINCT station_id, TRY_CAST(latitude AS DECIMAL(8,4)) AS latitude,
         TRY_CAST(longitude AS DECIMAL(9,4)) AS longitude, element,
         TRY_CAST(firstyear AS INTEGER) AS firstyear, TRY_CAST(lastyear AS INTEGER) AS lastyear
  FROM (SELECT NULLIF(regexp_replace(substr(line, 1, 12), '^\s+|\s+$', '', 'g'), '') AS station_id,
         NULLIF(regexp_replace(substr(line, 13, 9), '^\s+|\s+$', '', 'g'), '') AS latitude,
         NULLIF(regexp_replace(substr(line, 22, 10), '^\s+|\s+$', '', 'g'), '') AS longitude,
         NULLIF(regexp_replace(substr(line, 32, 5), '^\s+|\s+$', '', 'g'), '') AS element,
         NULLIF(regexp_replace(substr(line, 37, 5), '^\s+|\s+$', '', 'g'), '') AS firstyear,
         NULLIF(regexp_replace(substr(line, 42, 100000), '^\s+|\s+$', '', 'g'), '') AS lastyear
        FROM inventory_lines)
  WHERE starts_with(station_id, 'RS')
),
glossary AS (SELECT DISTINCT element_code, description FROM element_codes)
SELECT i.station_id, i.element, i.firstyear, i.lastyear, g.description
FROM inventory i LEFT JOIN glossary g ON g.element_code = i.element
