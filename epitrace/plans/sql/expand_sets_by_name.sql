SELECT concept_id, indicator_prefix, concept_set_name, is_qual, harmonized_flag, lower_bound, upper_bound
FROM (
  SELECT m.concept_id, r.*,
         row_number() OVER (PARTITION BY m.concept_id, r.indicator_prefix, r.concept_set_name
                            ORDER BY r.domain) AS rn
  FROM ({concept_registry}) r
  JOIN (SELECT DISTINCT concept_set_name, concept_id FROM concept_set_members WHERE is_most_recent_version) m
    ON m.concept_set_name = r.concept_set_name)
WHERE rn = 1
