SELECT data_partner_id, run_date AS data_extraction_date, cdm_name, cdm_version, shift_date_yn, max_num_shift_days
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY data_partner_id
    ORDER BY run_date DESC, cdm_name ASC NULLS LAST, cdm_version ASC NULLS LAST,
             shift_date_yn ASC NULLS LAST, max_num_shift_days ASC NULLS LAST) AS rn
  FROM manifest)
WHERE rn = 1
