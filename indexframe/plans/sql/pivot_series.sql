WITH accepted AS (
    SELECT * FROM $readings WHERE sheet_kind = 'groups' AND workbook_id NOT IN (
        SELECT workbook_id FROM $repeated_reading_keys WHERE sheet_kind = 'groups')
), lines AS (
    SELECT workbook_id, date_month, map(list(code_good_service), list(cpi_index)) AS figure
    FROM accepted GROUP BY ALL
)
SELECT workbook_id, date_month, strftime(date_month, '%B %Y') AS date_label,
       figure['0999'] AS index_0999, figure['01'] AS index_01, figure['02'] AS index_02,
       figure['03'] AS index_03, figure['04'] AS index_04, figure['05'] AS index_05,
       figure['06'] AS index_06, figure['07'] AS index_07, figure['08'] AS index_08,
       figure['09'] AS index_09, figure['10'] AS index_10, figure['11'] AS index_11,
       figure['12'] AS index_12, figure['13'] AS index_13, figure['12+13'] AS index_12_13
FROM lines
