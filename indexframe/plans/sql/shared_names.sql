SELECT workbook_id, name_good_service, count(DISTINCT code_good_service) AS code_count,
       max(code_good_service) AS shown_code,
       array_pop_back(list_sort(list(DISTINCT code_good_service))) AS hidden_codes
FROM index_readings WHERE sheet_kind = 'divisions' AND name_good_service IS NOT NULL
GROUP BY ALL HAVING code_count > 1
