SELECT workbook_id, sheet_kind, code_good_service, date_month, count(*) AS reading_count,
       min(cpi_index) AS min_index, max(cpi_index) AS max_index,
       count(DISTINCT [cpi_index, pct_change]) = 1 AS values_agree
FROM $readings GROUP BY ALL HAVING count(*) > 1
