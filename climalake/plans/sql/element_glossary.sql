-- One row per element code.
WITH glossary AS (SELECT DISTINCT element_code, description FROM element_codes)
SELECT * FROM glossary
