WITH usable AS $usable, series AS (
    SELECT area_id, sheet_kind, code_good_service, map(list(month_no), list(cpi_index)) AS figure
    FROM usable GROUP BY ALL
), rates AS (
    SELECT *, 100 * (cpi_index / figure[month_no - 12] - 1) AS yoy_pct,
           100 * (figure[month_no - 1] / figure[month_no - 12] - 1) AS if_unmoved,
           100 * (figure[month_no - 1] / figure[month_no - 13] - 1) AS month_before
    FROM usable JOIN series USING (area_id, sheet_kind, code_good_service)
)
SELECT area_id, sheet_kind, code_good_service, date_month, yoy_pct,
       yoy_pct - month_before AS change_points,
       if_unmoved - month_before AS base_points,
       yoy_pct - if_unmoved AS fresh_points
FROM rates WHERE change_points IS NOT NULL
