WITH f AS ({day_facts}),
s AS (
  SELECT person_id,
    max(CREATININE) AS CREATININE_during_strong_covid_hospitalization_indicator,
    max(FERRITIN) AS FERRITIN_during_strong_covid_hospitalization_indicator,
    max(CRP) AS CRP_during_strong_covid_hospitalization_indicator,
    max(STEROID) AS STEROID_during_strong_covid_hospitalization_indicator,
    max(LL_ECMO) AS LL_ECMO_during_strong_covid_hospitalization_indicator,
    max(LL_IMV) AS LL_IMV_during_strong_covid_hospitalization_indicator,
    max(COVID_patient_death) AS COVID_patient_death_during_strong_covid_hospitalization_indicator
  FROM f WHERE during_first_strong_COVID_hospitalization = 1 GROUP BY person_id),
w AS (
  SELECT person_id,
    max(CREATININE) AS CREATININE_during_weak_covid_hospitalization_indicator,
    max(FERRITIN) AS FERRITIN_during_weak_covid_hospitalization_indicator,
    max(CRP) AS CRP_during_weak_covid_hospitalization_indicator,
    max(STEROID) AS STEROID_during_weak_covid_hospitalization_indicator,
    max(LL_ECMO) AS LL_ECMO_during_weak_covid_hospitalization_indicator,
    max(LL_IMV) AS LL_IMV_during_weak_covid_hospitalization_indicator,
    max(COVID_patient_death) AS COVID_patient_death_during_weak_covid_hospitalization_indicator
  FROM f WHERE during_first_weak_COVID_hospitalization = 1 GROUP BY person_id)
SELECT coalesce(s.person_id, w.person_id) AS person_id, s.* EXCLUDE (person_id), w.* EXCLUDE (person_id)
FROM s FULL OUTER JOIN w ON s.person_id = w.person_id
