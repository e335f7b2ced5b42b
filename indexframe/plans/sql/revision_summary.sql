WITH months AS (
    SELECT area_id, sheet_kind, code_good_service, date_month,
           last(cpi_index ORDER BY released_at, reading_id)
               - first(cpi_index ORDER BY released_at, reading_id) AS revision
    FROM index_readings WHERE cpi_index IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT released_at) > 1
)
SELECT area_id, sheet_kind, code_good_service, count(*) AS months_compared,
       count(*) FILTER (revision <> 0) AS months_revised, avg(revision) AS mean_revision,
       avg(abs(revision)) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision
FROM months GROUP BY ALL
