SELECT person_id,
  max(BMI_rounded) AS BMI_max_observed_or_calculated_post_covid,
  max(PCR_AG_Pos) AS PCR_AG_Pos_post_covid_indicator,
  max(PCR_AG_Neg) AS PCR_AG_Neg_post_covid_indicator,
  max(Antibody_Pos) AS Antibody_Pos_post_covid_indicator,
  max(Antibody_Neg) AS Antibody_Neg_post_covid_indicator,
  max(CREATININE) AS CREATININE_post_covid_indicator,
  max(FERRITIN) AS FERRITIN_post_covid_indicator,
  max(CRP) AS CRP_post_covid_indicator,
  max(DIABETES) AS DIABETES_post_covid_indicator,
  max(STEROID) AS STEROID_post_covid_indicator,
  CAST(sum(had_vaccine_administered) AS BIGINT) AS number_of_COVID_vaccine_doses_post_covid,
  max(is_first_reinfection) AS had_at_least_one_reinfection_post_covid_indicator
FROM ({day_facts})
WHERE post_COVID = 1
GROUP BY person_id
