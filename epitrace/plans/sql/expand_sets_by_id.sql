WITH r AS ({concept_registry}),
pairs AS (
  SELECT m.concept_id, r.* FROM r
  JOIN (SELECT DISTINCT codeset_id, concept_id FROM concept_set_members) m ON m.codeset_id = r.codeset_id
  WHERE r.codeset_id IS NOT NULL
  UNION ALL
  SELECT m.concept_id, r.* FROM r
  JOIN (SELECT DISTINCT concept_set_name, concept_id FROM concept_set_members WHERE is_most_recent_version) m
    ON m.concept_set_name = r.concept_set_name
  WHERE r.codeset_id IS NULL)
SELECT concept_id, indicator_prefix, concept_set_name, is_qual, harmonized_flag, lower_bound, upper_bound
FROM (SELECT *, row_number() OVER (PARTITION BY concept_id, indicator_prefix, concept_set_name ORDER BY domain) AS rn
      FROM pairs)
WHERE rn = 1
