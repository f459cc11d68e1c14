SELECT person_id, date,
  max(CASE WHEN indicator_prefix = 'PCR_AG' THEN is_positive ELSE 0 END) AS PCR_AG_Pos,
  max(CASE WHEN indicator_prefix = 'PCR_AG' THEN is_negative ELSE 0 END) AS PCR_AG_Neg,
  max(CASE WHEN indicator_prefix = 'Antibody' THEN is_positive ELSE 0 END) AS Antibody_Pos,
  max(CASE WHEN indicator_prefix = 'Antibody' THEN is_negative ELSE 0 END) AS Antibody_Neg
FROM ({classify_results})
GROUP BY person_id, date
