SELECT c.person_id,
  CAST(coalesce((SELECT max(COVID_patient_death) FROM deaths d WHERE d.person_id = c.person_id), 0) AS INTEGER)
    AS COVID_patient_death_indicator,
  CAST(coalesce((SELECT max(death_within_specified_window_post_covid) FROM ({day_facts}) f
                 WHERE f.person_id = c.person_id), 0) AS INTEGER) AS death_within_specified_window_post_covid
FROM ({cohort}) c
