SELECT concept_set_name, codeset_id AS chosen_codeset_id,
       min_acceptable_value AS lower_bound, max_acceptable_value AS upper_bound
FROM (
  SELECT n.concept_set_name, c.*,
         row_number() OVER (PARTITION BY n.concept_set_name ORDER BY c.codeset_id DESC) AS rn
  FROM canonical_units c
  JOIN (SELECT DISTINCT codeset_id, concept_set_name FROM concept_set_members) n ON n.codeset_id = c.codeset_id)
WHERE rn = 1
