SELECT DISTINCT f.workbook_id, received_at, area_id, fetched_at
FROM workbook_files f
LEFT JOIN download_metadata m
  ON m.workbook_id = f.workbook_id
 AND received_at BETWEEN fetched_at - INTERVAL 1 HOUR AND fetched_at + INTERVAL 1 HOUR
