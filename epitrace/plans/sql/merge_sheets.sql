SELECT DISTINCT concept_set_name, indicator_prefix, domain, pre_during_post, codeset_id
FROM ({resolve_set_versions})
