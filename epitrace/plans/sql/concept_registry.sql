SELECT m.concept_set_name, m.indicator_prefix, m.domain, m.pre_during_post, m.codeset_id,
       h.harmonized_flag, b.lower_bound, b.upper_bound, q.is_qual
FROM ({merge_sheets}) m
JOIN ({flag_harmonized}) h ON h.concept_set_name = m.concept_set_name
JOIN ({flag_qualitative_sets}) q ON q.concept_set_name = m.concept_set_name
LEFT JOIN ({attach_bounds}) b ON b.concept_set_name = m.concept_set_name
