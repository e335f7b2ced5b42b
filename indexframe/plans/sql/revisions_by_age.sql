WITH figures AS (
    SELECT area_id, sheet_kind, code_good_service, date_month,
           date_diff('month', date_month, min(released_at))::INT AS age_months,
           first(cpi_index ORDER BY released_at, reading_id) AS oldest,
           last(cpi_index ORDER BY released_at, reading_id) AS newest
    FROM index_readings WHERE cpi_index > 0
    GROUP BY area_id, sheet_kind, code_good_service, date_month
    HAVING count(DISTINCT released_at) > 1
)
SELECT area_id, age_months, count(*) AS figures_compared,
       avg((newest <> oldest)::INT) AS revised_share,
       avg(abs(100 * (newest / oldest - 1))) AS mean_abs_revision_pct
FROM figures GROUP BY ALL
