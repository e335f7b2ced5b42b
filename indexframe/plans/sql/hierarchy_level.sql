SELECT reading_id, workbook_id, area_id, code_good_service, name_good_service, date_month, cpi_index,
       pct_change
FROM $readings WHERE sheet_kind = 'divisions' AND code_good_service LIKE '01__'
