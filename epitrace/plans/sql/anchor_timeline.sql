WITH c AS (SELECT person_id, COVID_first_PCR_or_AG_lab_positive, COVID_first_diagnosis_date,
                  COVID_first_poslab_or_diagnosis_date FROM ({cohort})),
md AS ({merge_domains}),
days AS (SELECT c.*, md.* EXCLUDE (person_id) FROM c LEFT JOIN md ON md.person_id = c.person_id),
e AS (SELECT DISTINCT * FROM episodes)
SELECT coalesce(d.person_id, e.person_id) AS person_id, d.* EXCLUDE (person_id), e.* EXCLUDE (person_id)
FROM days d FULL OUTER JOIN e ON e.person_id = d.person_id
