SELECT person_id, date,
  max(CASE WHEN indicator_prefix = 'WEIGHT' THEN value END) AS WEIGHT,
  max(CASE WHEN indicator_prefix = 'WEIGHT' THEN unit END) AS WEIGHT_unit,
  max(CASE WHEN indicator_prefix = 'HEIGHT' THEN value END) AS HEIGHT,
  max(CASE WHEN indicator_prefix = 'HEIGHT' THEN unit END) AS HEIGHT_unit,
  max(CASE WHEN indicator_prefix = 'BMI' THEN value END) AS BMI,
  max(CASE WHEN indicator_prefix = 'BMI' THEN unit END) AS BMI_unit,
  max(CASE WHEN indicator_prefix = 'CREATININE' THEN value END) AS CREATININE,
  max(CASE WHEN indicator_prefix = 'CREATININE' THEN unit END) AS CREATININE_unit,
  max(CASE WHEN indicator_prefix = 'FERRITIN' THEN value END) AS FERRITIN,
  max(CASE WHEN indicator_prefix = 'FERRITIN' THEN unit END) AS FERRITIN_unit,
  max(CASE WHEN indicator_prefix = 'CRP' THEN value END) AS CRP,
  max(CASE WHEN indicator_prefix = 'CRP' THEN unit END) AS CRP_unit
FROM ({daily_top_value})
GROUP BY person_id, date
