WITH figures AS (SELECT * FROM $release_readings WHERE cpi_index > 0), earlier AS (
    SELECT * REPLACE ((date_month + INTERVAL 1 MONTH)::DATE AS date_month) FROM figures
)
SELECT workbook_id, sheet_kind, code_good_service, date_month, f.cpi_index,
       e.cpi_index AS previous_index, f.pct_change,
       100 * (f.cpi_index / e.cpi_index - 1) AS computed_change
FROM figures f JOIN earlier e USING (workbook_id, sheet_kind, code_good_service, date_month)
WHERE abs(f.pct_change - computed_change) > 0.05
