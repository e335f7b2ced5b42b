WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, date_month ORDER BY pct_change) AS place,
           count(*) OVER (PARTITION BY area_id, date_month) AS n
    FROM $class_changes
)
SELECT area_id, date_month, count(*) AS class_count, count(*) FILTER (pct_change > 0) AS rising_count,
       count(*) FILTER (pct_change < 0) AS falling_count, median(pct_change) AS median_change,
       avg(pct_change) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean_change
FROM ordered GROUP BY ALL
