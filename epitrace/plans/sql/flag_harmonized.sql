SELECT DISTINCT concept_set_name,
       CASE WHEN concept_set_name IN (SELECT concept_set_name FROM ({unharmonized_sets_audit})) THEN 0 ELSE 1 END
         AS harmonized_flag
FROM concept_sheets
