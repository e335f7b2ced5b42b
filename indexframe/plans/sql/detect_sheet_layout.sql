WITH cells AS $cells, best AS (
    SELECT workbook_id, sheet, row_idx AS found_row, count(*) AS month_cells,
           min(col_idx) AS first_month_col
    FROM cells WHERE cell_month IS NOT NULL
    GROUP BY workbook_id, sheet, row_idx
    QUALIFY row_number() OVER (PARTITION BY workbook_id, sheet ORDER BY count(*) DESC, row_idx) = 1
)
SELECT workbook_id, sheet, found_row AS date_row_idx, month_cells, first_month_col,
       (SELECT min(c.row_idx) FROM cells c
        WHERE c.workbook_id = best.workbook_id AND c.sheet = best.sheet AND c.row_idx > found_row
          AND c.col_idx >= first_month_col AND c.cell_number IS NOT NULL) AS first_figure_row,
       found_row - sheet_layouts.date_row_idx AS row_shift
FROM best LEFT JOIN sheet_layouts USING (sheet)
