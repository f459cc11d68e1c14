SELECT c.codeset_id, n.concept_set_name, c.omop_unit_concept_id, c.omop_unit_concept_name,
       c.min_acceptable_value, c.max_acceptable_value
FROM canonical_units c
LEFT JOIN (SELECT codeset_id, min(concept_set_name) AS concept_set_name
           FROM concept_set_members GROUP BY codeset_id) n ON n.codeset_id = c.codeset_id
