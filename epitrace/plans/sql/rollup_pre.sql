SELECT person_id,
  max(BMI_rounded) AS BMI_max_observed_or_calculated_before_or_day_of_covid,
  max(PCR_AG_Pos) AS PCR_AG_Pos_before_or_day_of_covid_indicator,
  max(PCR_AG_Neg) AS PCR_AG_Neg_before_or_day_of_covid_indicator,
  max(Antibody_Pos) AS Antibody_Pos_before_or_day_of_covid_indicator,
  max(Antibody_Neg) AS Antibody_Neg_before_or_day_of_covid_indicator,
  max(WEIGHT) AS WEIGHT_before_or_day_of_covid_indicator,
  max(HEIGHT) AS HEIGHT_before_or_day_of_covid_indicator,
  max(CREATININE) AS CREATININE_before_or_day_of_covid_indicator,
  max(CRP) AS CRP_before_or_day_of_covid_indicator,
  max(DIABETES) AS DIABETES_before_or_day_of_covid_indicator,
  max(OBESITY) AS OBESITY_before_or_day_of_covid_indicator,
  max(SMOKER) AS SMOKER_before_or_day_of_covid_indicator,
  CAST(sum(had_vaccine_administered) AS BIGINT) AS number_of_COVID_vaccine_doses_before_or_day_of_covid
FROM ({day_facts})
WHERE pre_COVID = 1
GROUP BY person_id
