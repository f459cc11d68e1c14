SELECT concept_set_name, indicator_prefix,
       CASE WHEN is_qual = 1 THEN 'qualitative' ELSE 'quantitative' END AS kind,
       codeset_id, harmonized_flag, lower_bound, upper_bound
FROM ({concept_registry})
WHERE contains(domain, 'measurement')
