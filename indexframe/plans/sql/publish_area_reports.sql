WITH covered AS (
    SELECT 'groups' AS kind, * FROM $current WHERE sheet_kind = 'groups'
    UNION ALL
    SELECT 'foods', * FROM $current_foods
), figures AS (
    SELECT area_id, kind, date_month, code, short_name, cpi_index
    FROM covered JOIN $lookups USING (kind) WHERE code = code_good_service
), pins (kind, short_name, side) AS (
    VALUES ('groups', 'All items', -1), ('groups', 'Miscellaneous', 1),
           ('foods', 'All food and drink', -1), ('foods', 'Other food products', 1)
), latest AS (
    SELECT * FROM figures QUALIFY date_month = max(date_month) OVER (PARTITION BY area_id, kind)
), chosen AS (
    SELECT DISTINCT area_id, kind, short_name, side FROM figures JOIN pins USING (kind, short_name)
    UNION ALL BY NAME
    SELECT area_id, kind, short_name, 0 AS side, cpi_index, code FROM latest
    WHERE IF(kind = 'groups', code NOT IN ('0999', '02', '12', '13', '12+13'),
                              code NOT IN ('01', '0119'))
), report_columns AS (
    SELECT area_id, kind, short_name,
           row_number() OVER (report ORDER BY side, cpi_index DESC NULLS LAST, code)::INT
               AS column_position
    FROM chosen
    WINDOW report AS (PARTITION BY area_id, kind)
    QUALIFY sum(abs(side)) OVER report = 2
)
SELECT area_id, kind AS report_kind, date_month, strftime(date_month, '%B %Y') AS date_label,
       column_position, short_name AS column_label, cpi_index
FROM report_columns
JOIN (SELECT DISTINCT area_id, kind, date_month FROM figures) USING (area_id, kind)
LEFT JOIN figures USING (area_id, kind, date_month, short_name)
