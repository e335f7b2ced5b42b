WITH RECURSIVE codes AS (
    SELECT DISTINCT area_id, code_good_service AS code FROM index_readings
    WHERE regexp_full_match(code_good_service, '[0-9]{2,}|12\+13')
), parents AS (
    SELECT c.area_id, c.code, arg_max(p.code, IF(p.code = '0999', 0, length(p.code))) AS parent
    FROM codes c JOIN codes p USING (area_id)
    WHERE c.code NOT IN ('0999', p.code)
      AND (p.code = '0999' OR (c.code <> '12+13' AND starts_with(c.code, p.code))
           OR (p.code = '12+13' AND c.code IN ('12', '13')))
    GROUP BY ALL
), ancestors AS (
    SELECT area_id, code, parent AS ancestor FROM parents
    UNION ALL
    SELECT a.area_id, a.code, p.parent
    FROM ancestors a JOIN parents p ON p.area_id = a.area_id AND p.code = a.ancestor
)
SELECT area_id, code AS code_good_service, parent AS parent_code,
       (SELECT count(*) FROM ancestors a WHERE a.area_id = c.area_id AND a.code = c.code)::INT AS depth,
       (SELECT count(*) FROM parents p WHERE p.area_id = c.area_id AND p.parent = c.code)
           AS child_count,
       (SELECT count(*) FROM ancestors a WHERE a.area_id = c.area_id AND a.ancestor = c.code)
           AS descendant_count
FROM codes c LEFT JOIN parents USING (area_id, code)
