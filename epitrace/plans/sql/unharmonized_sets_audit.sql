SELECT DISTINCT concept_set_name, indicator_prefix
FROM concept_sheets
WHERE sheet = 'optional' AND contains(domain, 'measurement')
  AND concept_set_name NOT IN (
    SELECT concept_set_name FROM concept_set_members
    WHERE codeset_id IN (SELECT codeset_id FROM canonical_units))
