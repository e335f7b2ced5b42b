SELECT workbook_id,
       row_number() OVER (
           PARTITION BY workbook_id ORDER BY code_good_service, date_month, index_col, row_idx
       )::INT AS position,
       code_good_service, name_good_service, date_month, cpi_index, pct_change
FROM $load_sheets_by_layout WHERE sheet = 'cpi - by Major Groups '
