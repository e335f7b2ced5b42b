WITH alarms AS (
    SELECT * FROM index_readings WHERE abs(pct_change) >= 10
    QUALIFY row_number() OVER (
        PARTITION BY area_id, sheet_kind, code_good_service, date_month
        ORDER BY released_at, reading_id) = 1
)
SELECT area_id, sheet_kind, code_good_service, date_month, a.released_at AS raised_at,
       a.pct_change AS first_change, c.pct_change AS current_change,
       IF(abs(c.pct_change) >= 10, 'standing', 'withdrawn') AS status
FROM alarms a JOIN $current c USING (area_id, sheet_kind, code_good_service, date_month)
