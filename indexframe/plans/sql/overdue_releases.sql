WITH gaps AS (
    SELECT area_id, day, day - lag(day) OVER (PARTITION BY area_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT area_id, released_at::DATE AS day FROM index_readings)
)
SELECT area_id, count(*) AS release_days, max(day) AS last_release_day, avg(gap) AS mean_gap_days,
       (max(max(day)) OVER () - max(day))::INT AS silent_days,
       coalesce(silent_days > 1.5 * mean_gap_days AND silent_days > 1.5 * 31, false) AS is_overdue
FROM gaps GROUP BY area_id
