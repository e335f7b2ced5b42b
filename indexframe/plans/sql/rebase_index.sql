WITH usable AS $usable, bases AS (
    SELECT area_id, sheet_kind, code_good_service, avg(cpi_index) AS base_mean
    FROM usable WHERE year(date_month) = 2024 GROUP BY ALL HAVING count(*) = 12
)
SELECT area_id, sheet_kind, code_good_service, date_month, cpi_index, base_mean,
       100 * cpi_index / base_mean AS rebased_index
FROM usable LEFT JOIN bases USING (area_id, sheet_kind, code_good_service)
