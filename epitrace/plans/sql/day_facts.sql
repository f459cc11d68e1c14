WITH a AS ({anchor_timeline}),
stays AS (SELECT DISTINCT person_id, macrovisit_start_date AS s, macrovisit_end_date AS t
          FROM visits WHERE macrovisit_start_date IS NOT NULL AND macrovisit_end_date IS NOT NULL),
ri AS (SELECT person_id, min(date) AS rdate FROM a
       WHERE PCR_AG_Pos = 1 AND date_diff('day', COVID_first_poslab_or_diagnosis_date, date) > 60
       GROUP BY person_id)
SELECT a.person_id, a.date, a.COVID_first_PCR_or_AG_lab_positive, a.COVID_first_diagnosis_date,
  a.COVID_first_poslab_or_diagnosis_date,
  coalesce(DIABETES, 0) AS DIABETES, coalesce(OBESITY, 0) AS OBESITY, coalesce(SMOKER, 0) AS SMOKER,
  coalesce(STEROID, 0) AS STEROID, coalesce(LL_ECMO, 0) AS LL_ECMO, coalesce(LL_IMV, 0) AS LL_IMV,
  coalesce(had_vaccine_administered, 0) AS had_vaccine_administered,
  coalesce(PCR_AG_Pos, 0) AS PCR_AG_Pos, coalesce(PCR_AG_Neg, 0) AS PCR_AG_Neg,
  coalesce(Antibody_Pos, 0) AS Antibody_Pos, coalesce(Antibody_Neg, 0) AS Antibody_Neg,
  WEIGHT, WEIGHT_unit, HEIGHT, HEIGHT_unit, BMI_unit, CREATININE, CREATININE_unit, FERRITIN, FERRITIN_unit,
  CRP, CRP_unit, BMI_rounded, coalesce(COVID_patient_death, 0) AS COVID_patient_death,
  CASE WHEN a.date = ri.rdate THEN 1 ELSE 0 END AS is_first_reinfection,
  CASE WHEN a.date <= COVID_first_poslab_or_diagnosis_date THEN 1 ELSE 0 END AS pre_COVID,
  CASE WHEN a.date > COVID_first_poslab_or_diagnosis_date THEN 1 ELSE 0 END AS post_COVID,
  CASE WHEN a.date BETWEEN first_strong_COVID_hospitalization_start_date
                       AND first_strong_COVID_hospitalization_end_date THEN 1 ELSE 0 END
    AS during_first_strong_COVID_hospitalization,
  CASE WHEN a.date = first_strong_COVID_ED_only_start_date THEN 1 ELSE 0 END AS during_first_strong_COVID_ED_visit,
  CASE WHEN a.date BETWEEN first_weak_COVID_hospitalization_start_date
                       AND first_weak_COVID_hospitalization_end_date THEN 1 ELSE 0 END
    AS during_first_weak_COVID_hospitalization,
  CASE WHEN a.date = first_weak_COVID_ED_only_start_date THEN 1 ELSE 0 END AS during_first_weak_COVID_ED_visit,
  CASE WHEN COVID_patient_death = 1
            AND date_diff('day', COVID_first_poslab_or_diagnosis_date, a.date) > 0
            AND date_diff('day', COVID_first_poslab_or_diagnosis_date, a.date) < 60 THEN 1 ELSE 0 END
    AS death_within_specified_window_post_covid,
  CASE WHEN EXISTS (SELECT 1 FROM stays WHERE stays.person_id = a.person_id AND a.date BETWEEN stays.s AND stays.t)
       THEN 1 ELSE 0 END AS during_macrovisit_hospitalization
FROM a LEFT JOIN ri ON ri.person_id = a.person_id
