SELECT data_partner_id, run_date, max_num_shift_days,
       CASE WHEN max_num_shift_days = '' THEN '0'
            ELSE regexp_replace(lower(max_num_shift_days), 'na', '0', 'g') END AS cleaned_shift_days
FROM manifest
