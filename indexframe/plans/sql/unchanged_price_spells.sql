WITH months AS (
    SELECT *, max(date_month) OVER (PARTITION BY area_id, sheet_kind, code_good_service) AS last_month,
           month_no - row_number() OVER (
               PARTITION BY area_id, sheet_kind, code_good_service, cpi_index ORDER BY month_no) AS spell
    FROM $usable
)
SELECT area_id, sheet_kind, code_good_service, min(date_month) AS spell_start,
       max(date_month) AS spell_end, count(*)::INT AS month_count, cpi_index,
       max(date_month) = max(last_month) AS is_ongoing
FROM months GROUP BY area_id, sheet_kind, code_good_service, cpi_index, spell HAVING count(*) >= 6
