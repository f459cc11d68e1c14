WITH c AS ({cohort}),
f AS ({day_facts}),
e AS (SELECT DISTINCT * FROM episodes),
r AS (SELECT person_id,
        max(CASE WHEN during_first_strong_COVID_hospitalization = 1 AND (LL_ECMO = 1 OR LL_IMV = 1) THEN 1 ELSE 0 END) AS vs,
        max(CASE WHEN during_first_weak_COVID_hospitalization = 1 AND (LL_ECMO = 1 OR LL_IMV = 1) THEN 1 ELSE 0 END) AS vw,
        max(death_within_specified_window_post_covid) AS dw
      FROM f GROUP BY person_id)
SELECT c.person_id,
  CASE WHEN c.COVID_first_PCR_or_AG_lab_positive IS NULL AND c.COVID_first_diagnosis_date IS NULL THEN 'No_COVID_index'
       WHEN coalesce(r.dw, 0) = 1 THEN 'Death_within_n_days_after_COVID_index'
       WHEN coalesce(r.vs, 0) = 1 THEN 'Severe_ECMO_IMV_in_Hosp_around_strong_signal_COVID_index'
       WHEN e.first_strong_COVID_hospitalization_start_date IS NOT NULL THEN 'Moderate_Hosp_around_strong_signal_COVID_index'
       WHEN e.first_strong_COVID_ED_only_start_date IS NOT NULL THEN 'Mild_ED_around_strong_signal_COVID_index'
       WHEN coalesce(r.vw, 0) = 1 THEN 'Severe_ECMO_IMV_in_Hosp_around_weak_signal_COVID_index'
       WHEN e.first_weak_COVID_hospitalization_start_date IS NOT NULL THEN 'Moderate_Hosp_around_weak_signal_COVID_index'
       WHEN e.first_weak_COVID_ED_only_start_date IS NOT NULL THEN 'Mild_ED_around_weak_signal_COVID_index'
       ELSE 'Mild_No_ED_or_Hosp_around_COVID_index' END AS Severity_Type
FROM c LEFT JOIN r ON r.person_id = c.person_id LEFT JOIN e ON e.person_id = c.person_id
