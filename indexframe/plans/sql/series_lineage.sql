WITH RECURSIVE codes AS (
    SELECT area_id, code_good_service AS code, list(DISTINCT name_good_service) AS names,
           list(DISTINCT workbook_id) AS workbooks
    FROM index_readings WHERE sheet_kind = 'divisions' GROUP BY ALL
), links AS (
    SELECT area_id, a.code, b.code AS other FROM codes a JOIN codes b USING (area_id)
    WHERE list_has_any(a.names, b.names) AND NOT list_has_any(a.workbooks, b.workbooks)
), reach AS (
    SELECT area_id, code, code AS other FROM codes
    UNION
    SELECT r.area_id, r.code, l.other FROM reach r JOIN links l ON l.area_id = r.area_id AND l.code = r.other
)
SELECT area_id, code AS code_good_service, min(other) AS lineage_code, count(*) AS code_count
FROM reach GROUP BY ALL
