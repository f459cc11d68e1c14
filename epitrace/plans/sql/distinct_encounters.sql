SELECT person_id, min(visit_start_date) AS visit_start_date, macrovisit_start_date
FROM ({plausible_visits})
WHERE macrovisit_start_date IS NOT NULL
GROUP BY person_id, macrovisit_start_date
UNION ALL
SELECT DISTINCT person_id, visit_start_date, CAST(NULL AS DATE) AS macrovisit_start_date
FROM ({plausible_visits})
WHERE macrovisit_start_date IS NULL
