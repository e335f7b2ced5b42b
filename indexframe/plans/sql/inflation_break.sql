WITH series AS (
    SELECT area_id, sheet_kind, code_good_service, count(*) AS change_count,
           list(pct_change ORDER BY date_month) AS changes, list(date_month ORDER BY date_month) AS months
    FROM $current WHERE pct_change IS NOT NULL GROUP BY ALL
), splits AS (
    SELECT area_id, sheet_kind, code_good_service, months[n + 1] AS break_month,
           list_avg(changes[:n]) AS mean_before, list_avg(changes[n + 1:]) AS mean_after, change_count,
           n * (change_count - n) / change_count * pow(mean_after - mean_before, 2) AS gain
    FROM (SELECT *, unnest(generate_series(6, change_count - 6)) AS n FROM series)
), judged AS (
    SELECT *, max(gain) OVER (PARTITION BY area_id, sheet_kind, code_good_service) AS best FROM splits
)
SELECT * EXCLUDE (gain, best) REPLACE (
    IF(abs(mean_before) <= 1e-9, 0, mean_before) AS mean_before,
    IF(abs(mean_after) <= 1e-9, 0, mean_after) AS mean_after)
FROM judged WHERE gain >= best - 1e-9 * (1 + best)
QUALIFY row_number() OVER (PARTITION BY area_id, sheet_kind, code_good_service ORDER BY break_month) = 1
