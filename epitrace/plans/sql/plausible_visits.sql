SELECT v.visit_occurrence_id, v.person_id, v.data_partner_id, v.visit_start_date,
       v.macrovisit_start_date, v.macrovisit_end_date
FROM visits v
JOIN ({latest_manifest}) m ON m.data_partner_id = v.data_partner_id
WHERE v.visit_start_date >= DATE '2018-01-01'
  AND v.visit_start_date < m.data_extraction_date + 730
