SELECT p.person_id, p.date, p.WEIGHT, p.WEIGHT_unit, p.HEIGHT, p.HEIGHT_unit, p.BMI_unit,
       p.CREATININE, p.CREATININE_unit, p.FERRITIN, p.FERRITIN_unit, p.CRP, p.CRP_unit,
       o.BMI_rounded, o.OBESITY
FROM ({pivot_measurements}) p
JOIN ({obesity_flag}) o ON o.person_id = p.person_id AND o.date = p.date
