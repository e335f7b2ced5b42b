WITH usable AS $usable, ratios AS (
    SELECT area_id, sheet_kind, code_good_service, u.date_month,
           max(u.cpi_index) / sum(w.cpi_index / IF(abs(u.month_no - w.month_no) = 6, 24, 12)) AS ratio
    FROM usable u JOIN usable w USING (area_id, sheet_kind, code_good_service)
    WHERE abs(u.month_no - w.month_no) <= 6
    GROUP BY ALL HAVING count(*) = 13
), means AS (
    SELECT area_id, sheet_kind, code_good_service, month(date_month)::INT AS month_of_year,
           count(*)::INT AS ratio_count, avg(ratio) AS mean_ratio
    FROM ratios GROUP BY ALL
)
SELECT * EXCLUDE (mean_ratio), mean_ratio / avg(mean_ratio) OVER series AS seasonal_factor
FROM means
WINDOW series AS (PARTITION BY area_id, sheet_kind, code_good_service)
QUALIFY count(*) OVER series = 12
