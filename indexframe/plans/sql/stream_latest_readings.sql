SELECT area_id, sheet_kind, code_good_service, name_good_service, date_month, cpi_index, pct_change,
       reading_id, released_at
FROM $current
QUALIFY date_month = max(date_month) OVER (PARTITION BY area_id, sheet_kind, code_good_service)
