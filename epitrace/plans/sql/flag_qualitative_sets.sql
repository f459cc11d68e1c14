SELECT DISTINCT concept_set_name,
       CASE WHEN concept_set_name IN ('sars2_pcr_antigen_tests', 'sars2_antibody_tests',
                                      'lab_result_positive', 'lab_result_negative') THEN 1 ELSE 0 END AS is_qual
FROM concept_sheets
