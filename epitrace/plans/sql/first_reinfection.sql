SELECT person_id, min(date) AS date, 1 AS is_first_reinfection
FROM ({anchor_timeline})
WHERE date IS NOT NULL AND PCR_AG_Pos = 1
  AND date_diff('day', COVID_first_poslab_or_diagnosis_date, date) > 60
GROUP BY person_id
