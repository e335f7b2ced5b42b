SELECT area_id, date_month, min(released_at) AS first_released_at, min(loaded_at) AS first_loaded_at,
       (min(released_at)::DATE - last_day(date_month))::INT AS release_lag_days,
       (min(loaded_at)::DATE - last_day(date_month))::INT AS load_lag_days,
       count(DISTINCT workbook_id) AS workbook_count
FROM index_readings WHERE cpi_index IS NOT NULL GROUP BY area_id, date_month
