SELECT c.codeset_id, CAST(c.n * coalesce(m.n, 1) AS BIGINT) AS joined_rows
FROM (SELECT codeset_id, count(*) AS n FROM canonical_units GROUP BY codeset_id) c
LEFT JOIN (SELECT codeset_id, count(*) AS n FROM concept_set_members GROUP BY codeset_id) m
  ON m.codeset_id = c.codeset_id
WHERE c.n * coalesce(m.n, 1) > 1
