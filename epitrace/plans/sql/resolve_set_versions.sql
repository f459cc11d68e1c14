SELECT s.sheet, s.concept_set_name, s.indicator_prefix, s.domain, s.pre_during_post, c.codeset_id
FROM concept_sheets s
LEFT JOIN (SELECT DISTINCT concept_set_name, codeset_id FROM concept_set_members WHERE is_most_recent_version) c
  ON c.concept_set_name = s.concept_set_name
