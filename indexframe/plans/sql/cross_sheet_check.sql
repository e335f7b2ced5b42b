WITH figures AS (SELECT * FROM $release_readings WHERE cpi_index IS NOT NULL)
SELECT workbook_id, code_good_service,
       count(*) FILTER (g.cpi_index IS NOT NULL AND d.cpi_index IS NOT NULL) AS months_compared,
       count(*) FILTER (g.cpi_index IS NULL OR d.cpi_index IS NULL) AS months_one_sided,
       count(*) FILTER (g.cpi_index <> d.cpi_index) AS months_differing,
       max(abs(g.cpi_index - d.cpi_index)) AS max_abs_gap
FROM (SELECT * FROM figures WHERE sheet_kind = 'groups') g
FULL JOIN (SELECT * FROM figures WHERE sheet_kind = 'divisions') d
    USING (workbook_id, code_good_service, date_month)
GROUP BY ALL HAVING count(g.cpi_index) > 0 AND count(d.cpi_index) > 0
