WITH goods AS (
    SELECT * FROM $usable
    WHERE sheet_kind = 'divisions' AND regexp_full_match(code_good_service, '[0-9]{6,}')
)
SELECT g.area_id, left(g.code_good_service, 2) AS group_code, year(g.date_month)::INT AS year,
       count(*) AS months_observed,
       avg((g.cpi_index > p.cpi_index)::INT) AS rise_share,
       avg((g.cpi_index < p.cpi_index)::INT) AS fall_share,
       avg(abs(100 * (g.cpi_index / p.cpi_index - 1))) FILTER (g.cpi_index <> p.cpi_index)
           AS mean_move_pct
FROM goods g JOIN goods p
  ON p.area_id = g.area_id AND p.code_good_service = g.code_good_service
 AND p.month_no = g.month_no - 1
GROUP BY ALL
