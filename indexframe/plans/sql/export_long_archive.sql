SELECT reading_id, workbook_id, area_id, sheet_kind,
       nullif(code_good_service, '') AS code_good_service,
       nullif(name_good_service, '') AS name_good_service, date_month, cpi_index, pct_change
FROM $readings
