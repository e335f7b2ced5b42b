WITH usable AS $usable, series AS (
    SELECT area_id, sheet_kind, code_good_service, map(list(month_no), list(cpi_index)) AS figure
    FROM usable GROUP BY ALL
)
SELECT area_id, sheet_kind, code_good_service, date_month, cpi_index,
       100 * (cpi_index / figure[month_no - 1] - 1) AS mom_pct,
       100 * (cpi_index / figure[month_no - 12] - 1) AS yoy_pct,
       100 * (cpi_index / figure[month_no - month(date_month)] - 1) AS ytd_pct,
       cpi_index - 100 AS since_base_pct
FROM usable JOIN series USING (area_id, sheet_kind, code_good_service)
