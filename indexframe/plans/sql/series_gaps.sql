WITH months AS (
    SELECT *, count(*) FILTER (NOT is_filled) OVER (
                  PARTITION BY area_id, sheet_kind, code_good_service ORDER BY date_month) AS gap_no
    FROM $fill_missing_months
    LEFT JOIN $current USING (area_id, sheet_kind, code_good_service, date_month)
)
SELECT area_id, sheet_kind, code_good_service, min(date_month) AS gap_start, max(date_month) AS gap_end,
       count(*)::INT AS month_count, (count(*) - count(reading_id))::INT AS unlisted_months
FROM months WHERE is_filled GROUP BY area_id, sheet_kind, code_good_service, gap_no
