SELECT released_at::DATE AS release_day, sheet_kind, count(*) AS reading_count,
       count(*) - count(cpi_index) AS missing_count,
       count(*) FILTER (loaded_at > released_at + INTERVAL 48 HOUR) AS late_count,
       max(date_month) AS latest_month
FROM $readings GROUP BY ALL
