WITH periods AS (
    SELECT area_id, sheet_kind, code_good_service, year(date_month) AS year, suffix,
           count(*)::INT AS month_count, avg(cpi_index) AS mean_index
    FROM (SELECT *, unnest(['', '-Q' || quarter(date_month)]) AS suffix FROM $usable)
    GROUP BY ALL
), judged AS (
    SELECT *, month_count = IF(suffix = '', 12, 3) AS is_complete FROM periods
)
SELECT area_id, sheet_kind, code_good_service, year || suffix AS period_label, p.month_count,
       p.mean_index, p.is_complete,
       IF(p.is_complete AND e.is_complete, p.mean_index / e.mean_index, NULL) AS year_ratio
FROM judged p LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM judged) e
    USING (area_id, sheet_kind, code_good_service, year, suffix)
