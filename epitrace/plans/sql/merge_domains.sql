WITH src AS (
  SELECT person_id, visit_start_date AS date FROM visits
  UNION ALL BY NAME
  SELECT person_id, date,
    CASE WHEN indicator_prefix = 'DIABETES' THEN flag END AS DIABETES,
    CASE WHEN indicator_prefix = 'OBESITY' THEN flag END AS OBESITY,
    CASE WHEN indicator_prefix = 'SMOKER' THEN flag END AS SMOKER,
    CASE WHEN indicator_prefix = 'STEROID' THEN flag END AS STEROID,
    CASE WHEN indicator_prefix = 'LL_ECMO' THEN flag END AS LL_ECMO,
    CASE WHEN indicator_prefix = 'LL_IMV' THEN flag END AS LL_IMV,
    CASE WHEN indicator_prefix = 'had_vaccine_administered' THEN flag END AS had_vaccine_administered
  FROM domain_facts
  UNION ALL BY NAME
  SELECT * FROM ({qualitative_facts})
  UNION ALL BY NAME
  SELECT * FROM ({quantitative_facts})
  UNION ALL BY NAME
  SELECT person_id, date, COVID_patient_death FROM ({plausible_deaths}))
SELECT person_id, date,
  max(DIABETES) AS DIABETES, max(OBESITY) AS OBESITY, max(SMOKER) AS SMOKER, max(STEROID) AS STEROID,
  max(LL_ECMO) AS LL_ECMO, max(LL_IMV) AS LL_IMV, max(had_vaccine_administered) AS had_vaccine_administered,
  max(PCR_AG_Pos) AS PCR_AG_Pos, max(PCR_AG_Neg) AS PCR_AG_Neg,
  max(Antibody_Pos) AS Antibody_Pos, max(Antibody_Neg) AS Antibody_Neg,
  max(WEIGHT) AS WEIGHT, max(WEIGHT_unit) AS WEIGHT_unit, max(HEIGHT) AS HEIGHT, max(HEIGHT_unit) AS HEIGHT_unit,
  max(BMI_unit) AS BMI_unit, max(CREATININE) AS CREATININE, max(CREATININE_unit) AS CREATININE_unit,
  max(FERRITIN) AS FERRITIN, max(FERRITIN_unit) AS FERRITIN_unit, max(CRP) AS CRP, max(CRP_unit) AS CRP_unit,
  max(BMI_rounded) AS BMI_rounded, max(COVID_patient_death) AS COVID_patient_death
FROM src
GROUP BY person_id, date
