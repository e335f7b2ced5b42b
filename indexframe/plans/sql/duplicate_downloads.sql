SELECT workbook_id,
       first_value(workbook_id) OVER (PARTITION BY content ORDER BY fetched_at, workbook_id)
           AS original_id,
       workbook_id <> original_id AS is_copy,
       count(*) OVER (PARTITION BY content) AS file_count,
       octet_length(content) AS byte_count
FROM workbook_files WHERE octet_length(content) > 0
