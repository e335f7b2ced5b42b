WITH usable AS $usable, changes AS (
    SELECT u.*, ln(u.cpi_index / e.cpi_index) AS log_change
    FROM usable u JOIN (SELECT * REPLACE (month_no + 1 AS month_no) FROM usable) e
        USING (area_id, sheet_kind, code_good_service, month_no)
), spreads AS (
    SELECT area_id, sheet_kind, code_good_service, median(log_change) AS middle, mad(log_change) AS spread
    FROM changes GROUP BY ALL HAVING count(*) >= 12 AND spread >= 1e-9
)
SELECT area_id, sheet_kind, code_good_service, date_month, cpi_index, log_change,
       0.6745 * (log_change - middle) / spread AS score
FROM changes JOIN spreads USING (area_id, sheet_kind, code_good_service)
WHERE abs(score) > 3.5
