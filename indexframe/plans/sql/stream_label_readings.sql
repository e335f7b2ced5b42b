SELECT reading_id, workbook_id, area_id, code_good_service, name_good_service, short_name_good_service,
       line_no, date_month, cpi_index, pct_change
FROM $readings LEFT JOIN group_labels USING (code_good_service, name_good_service)
WHERE sheet_kind = 'groups'
