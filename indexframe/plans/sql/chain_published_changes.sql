WITH RECURSIVE figures AS (
    SELECT *, year(date_month) * 12 + month(date_month) AS month_no FROM $release_readings
), chains AS (
    SELECT workbook_id, sheet_kind, code_good_service, month_no, date_month, date_month AS anchor_month,
           cpi_index, IF(cpi_index > 0, cpi_index, NULL) AS chained_index
    FROM figures
    QUALIFY (pct_change > -100 AND month_no - 1 = lag(month_no) OVER (
        PARTITION BY workbook_id, sheet_kind, code_good_service ORDER BY month_no)) IS NOT TRUE
    UNION ALL
    SELECT workbook_id, sheet_kind, code_good_service, month_no, f.date_month, anchor_month,
           f.cpi_index, chained_index * (1 + pct_change / 100)
    FROM (SELECT * REPLACE (month_no + 1 AS month_no) FROM chains)
    JOIN figures f USING (workbook_id, sheet_kind, code_good_service, month_no)
    WHERE pct_change > -100
)
SELECT * EXCLUDE (month_no) FROM chains
