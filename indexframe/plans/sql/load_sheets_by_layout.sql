WITH figures AS $coerce_numeric
SELECT workbook_id, sheet, row_idx, index_col, code_good_service, name_good_service, date_month,
       i.cell_number AS cpi_index, p.cell_number AS pct_change
FROM $data_region
JOIN $month_map USING (workbook_id, sheet)
LEFT JOIN (SELECT *, col_idx AS index_col FROM figures) i USING (workbook_id, sheet, row_idx, index_col)
LEFT JOIN (SELECT *, col_idx AS pct_col FROM figures) p USING (workbook_id, sheet, row_idx, pct_col)
WHERE is_kept
