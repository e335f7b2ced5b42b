-- The cells of sheets that have a layout, with that layout.
SELECT *, col_idx > greatest(code_col, name_col) AS is_data_col
FROM $cells JOIN sheet_layouts USING (sheet)
