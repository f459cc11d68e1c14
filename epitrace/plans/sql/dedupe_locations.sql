SELECT location_id, city, state, zip AS postal_code, county
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY location_id
    ORDER BY city ASC NULLS LAST, state ASC NULLS LAST, zip ASC NULLS LAST, county ASC NULLS LAST) AS rn
  FROM locations)
WHERE rn = 1
