SELECT DISTINCT concept_set_name, codeset_id, concept_id
FROM concept_set_members WHERE is_most_recent_version
