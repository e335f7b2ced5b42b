SELECT area_id, sheet_kind, code_good_service, date_month, name_good_service, cpi_index, pct_change,
       reading_id, released_at
FROM index_readings
WHERE greatest(released_at, loaded_at) < TIMESTAMP '2025-10-01'
QUALIFY row_number() OVER (
    PARTITION BY area_id, sheet_kind, code_good_service, date_month
    ORDER BY released_at DESC, reading_id DESC) = 1
