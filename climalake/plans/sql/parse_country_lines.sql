-- Country code and name rows.
WITH countries AS (
  SELECT NULLIF(regexp_replace(substr(line, 1, 3), '^\s+|\s+$', '', 'g'), '') AS code,
         NULLIF(regexp_replace(substr(line, 4, 100000), '^\s+|\s+$', '', 'g'), '') AS name
  FROM country_lines
)
SELECT * FROM countries
