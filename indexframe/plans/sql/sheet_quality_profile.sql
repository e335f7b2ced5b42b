WITH months AS (
    SELECT *, lag(date_month) OVER (PARTITION BY workbook_id, sheet ORDER BY index_col) AS month_before
    FROM $month_map
), month_counts AS (
    SELECT workbook_id, sheet, count(*) AS n, count(DISTINCT date_month) AS different,
           date_diff('month', min(date_month), max(date_month)) + 1 AS span,
           count(pct_col) AS paired, bool_or(date_month < month_before) AS goes_back
    FROM months GROUP BY ALL
), lines AS (
    SELECT * FROM $data_region WHERE is_kept
), value_counts AS (
    SELECT workbook_id, sheet, count(*) FILTER (cell_text IS NULL) AS absent,
           count(cell_text) FILTER (cell_number IS NULL) AS bad
    FROM lines JOIN months USING (workbook_id, sheet)
    LEFT JOIN (SELECT *, col_idx AS index_col FROM $coerce_numeric)
        USING (workbook_id, sheet, row_idx, index_col)
    GROUP BY ALL
)
SELECT workbook_id, sheet, coalesce(n, 0) AS month_columns,
       coalesce(n - different, 0) AS repeated_months,
       coalesce(span - different, 0) AS skipped_months,
       coalesce(n - paired, 0) AS columns_without_pct,
       NOT coalesce(goes_back, false) AS in_order, coalesce(coded, 0) AS coded_rows,
       coalesce(absent, 0) AS absent_values, coalesce(bad, 0) AS bad_values
FROM (SELECT DISTINCT workbook_id, sheet FROM $placed_cells)
LEFT JOIN month_counts USING (workbook_id, sheet)
LEFT JOIN (SELECT workbook_id, sheet, count(*) AS coded FROM lines GROUP BY ALL) USING (workbook_id, sheet)
LEFT JOIN value_counts USING (workbook_id, sheet)
