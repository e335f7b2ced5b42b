SELECT area_id, sheet_kind, code_good_service,
       row_number() OVER (
           PARTITION BY area_id, sheet_kind, code_good_service ORDER BY date_month DESC
       )::INT AS recency,
       name_good_service, date_month, cpi_index, pct_change
FROM $current QUALIFY recency <= 3
