WITH RECURSIVE changes AS $class_changes, links AS (
    SELECT area_id, a.code_good_service AS code, b.code_good_service AS other
    FROM changes a JOIN changes b USING (area_id, date_month)
    GROUP BY ALL
    HAVING count(*) >= 12 AND corr(a.pct_change, b.pct_change) >= 0.8
       AND max(a.pct_change) - min(a.pct_change) >= 1e-9
       AND max(b.pct_change) - min(b.pct_change) >= 1e-9
), reach AS (
    SELECT area_id, code_good_service AS code, code_good_service AS other FROM changes
    UNION
    SELECT r.area_id, r.code, l.other FROM reach r JOIN links l ON l.area_id = r.area_id AND l.code = r.other
)
SELECT area_id, code AS code_good_service, min(other) AS cluster_code, count(*) AS cluster_size
FROM reach GROUP BY ALL
