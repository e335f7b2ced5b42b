SELECT r.kind AS lookup_kind, code_good_service, name_good_service,
       IF(l.code IS NULL, 'unknown_code', 'name_differs') AS reason,
       count(*) AS reading_count, count(DISTINCT workbook_id) AS workbook_count,
       count(DISTINCT area_id) AS area_count
FROM $labelled_readings r LEFT JOIN $lookups l ON l.kind = r.kind AND l.code = r.code_good_service
WHERE r.short_name IS NULL GROUP BY ALL
