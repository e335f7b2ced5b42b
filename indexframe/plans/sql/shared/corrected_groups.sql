-- The positive current indexes of the groups sheet, with slipped decimal points put right.
SELECT area_id, code_good_service, date_month, coalesce(corrected_index, c.cpi_index) AS cpi_index
FROM $current c
LEFT JOIN $decimal_slips USING (workbook_id, sheet_kind, code_good_service, date_month)
WHERE sheet_kind = 'groups' AND c.cpi_index > 0
