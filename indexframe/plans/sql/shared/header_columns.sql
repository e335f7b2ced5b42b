-- Every data column that has a header cell or a date cell.
SELECT workbook_id, sheet, col_idx,
       max(cell_text) FILTER (row_idx = header_row_idx) AS header_text,
       max(cell_text) FILTER (row_idx = date_row_idx) AS date_text,
       max(cell_month) FILTER (row_idx = date_row_idx) AS date_month
FROM $placed_cells
WHERE is_data_col AND row_idx IN (header_row_idx, date_row_idx)
GROUP BY ALL
