SELECT e.person_id, e.visit_start_date, e.macrovisit_start_date,
       CAST(date_diff('day', e.visit_start_date, c.COVID_first_poslab_or_diagnosis_date) AS INTEGER)
         AS earliest_index_minus_visit_start_date
FROM ({distinct_encounters}) e JOIN ({cohort}) c ON c.person_id = e.person_id
