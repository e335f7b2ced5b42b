-- A stretch is a run of high months together with the low month that ends it.
WITH months AS (
    SELECT *, cpi_index >= 200 AS is_high, count(*) FILTER (cpi_index < 200) OVER (
                  PARTITION BY area_id, sheet_kind, code_good_service ORDER BY date_month DESC) AS stretch
    FROM $usable
)
SELECT area_id, sheet_kind, code_good_service, min(date_month) AS episode_start,
       max(date_month) FILTER (is_high) AS episode_end, (count(*) FILTER (is_high))::INT AS month_count,
       max(cpi_index) AS peak_index, max(date_month) FILTER (NOT is_high) AS ended_in
FROM months GROUP BY area_id, sheet_kind, code_good_service, stretch HAVING bool_or(is_high)
