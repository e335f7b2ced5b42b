SELECT workbook_id, sheet, row_idx, col_idx, cell_text, cell_number
FROM $placed_cells WHERE row_idx >= data_start_row AND is_data_col
