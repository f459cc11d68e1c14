WITH k AS (SELECT m.concept_id, r.indicator_prefix FROM ({concept_registry}) r JOIN concept_set_members m
           ON m.concept_set_name = r.concept_set_name AND m.is_most_recent_version)
SELECT measurement_id, person_id, date, indicator_prefix,
       CASE WHEN value_as_concept_id IN (SELECT concept_id FROM k WHERE indicator_prefix = 'Pos_Value')
            THEN 1 ELSE 0 END AS is_positive,
       CASE WHEN value_as_concept_id IN (SELECT concept_id FROM k WHERE indicator_prefix = 'Neg_Value')
            THEN 1 ELSE 0 END AS is_negative
FROM ({tag_measurements})
WHERE is_qual = 1 AND indicator_prefix NOT IN ('Pos_Value', 'Neg_Value')
