SELECT area_id, sheet_kind, code_good_service, date_month, name_good_service, cpi_index, pct_change,
       reading_id, released_at
FROM $current
