WITH lines AS (
    SELECT workbook_id, sheet, row_idx,
           max(cell_text) FILTER (col_idx = code_col) AS raw_code,
           max(cell_text) FILTER (col_idx = name_col) AS name_good_service
    FROM $placed_cells WHERE row_idx >= data_start_row GROUP BY ALL
)
SELECT workbook_id, sheet, row_idx, raw_code,
       IF(ends_with(raw_code, '.0'), left(raw_code, -2), raw_code) AS code_good_service,
       name_good_service, raw_code IS NOT NULL AS is_kept
FROM lines
