WITH latest AS (
    SELECT * FROM $labelled_readings
    QUALIFY date_month = max(date_month) OVER (PARTITION BY workbook_id, kind)
), reports AS (
    SELECT DISTINCT workbook_id, kind FROM latest
), parts AS (
    SELECT workbook_id, kind, 2 AS part, short_name, code_good_service, cpi_index, reading_id
    FROM latest
    WHERE IF(kind = 'groups', code_good_service NOT IN ('0999', '02', '12', '13', '12+13'),
                              code_good_service NOT IN ('01', '0119'))
    UNION ALL BY NAME
    SELECT *, 1 AS part, IF(kind = 'groups', 'All items', 'All food and drink') AS short_name
    FROM reports
    UNION ALL BY NAME
    SELECT *, 3 AS part, IF(kind = 'groups', 'Miscellaneous', 'Other food products') AS short_name
    FROM reports
)
SELECT workbook_id, kind AS report_kind,
       row_number() OVER (
           PARTITION BY workbook_id, kind
           ORDER BY part, cpi_index DESC NULLS LAST, code_good_service, reading_id
       )::INT AS column_position,
       short_name AS column_label, code_good_service, cpi_index
FROM parts
