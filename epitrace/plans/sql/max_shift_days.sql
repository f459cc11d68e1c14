SELECT CAST(coalesce(max(TRY_CAST(trim(max_num_shift_days) AS INTEGER)), 0) AS INTEGER) AS max_shift_days
FROM ({cohort})
