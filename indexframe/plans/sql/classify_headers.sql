WITH roles AS (
    SELECT workbook_id, sheet, unnest([index_col, pct_col]) AS col_idx, unnest(['index', 'pct']) AS role
    FROM $month_map
)
SELECT workbook_id, sheet, col_idx,
       coalesce(regexp_full_match(header_text, '[[:space:]]*[Ii][Nn][Dd][Ee][Xx][[:space:]]*'), false)
           AS is_index,
       coalesce(contains(header_text, '%'), false) AS is_pct,
       coalesce(date_text, IF(is_index, header_text, NULL)) AS month_token,
       coalesce(role, 'skipped') AS column_role
FROM $header_columns LEFT JOIN roles USING (workbook_id, sheet, col_idx)
