SELECT workbook_id, sheet, col_idx, cell_text, cell_month AS month_start,
       last_day(cell_month) AS month_end, strftime(cell_month, '%B %Y') AS date_label
FROM $placed_cells WHERE row_idx = date_row_idx
