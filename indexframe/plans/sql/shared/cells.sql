-- Every filled cell once, with the month that it names and the number that it spells.
WITH month_words AS (
    SELECT DISTINCT lower(unnest([name, left(name, 3), IF(number = 9, 'Sept', name)])) AS word, number
    FROM (SELECT monthname(make_date(2000, n, 1)) AS name, n AS number FROM range(1, 13) months(n))
), texts AS (
    SELECT DISTINCT cell_text, trim(cell_text, ' ') AS bare, replace(cell_text, '.', '') AS undotted
    FROM sheet_cells
), named AS (
    SELECT cell_text, min(number) AS named_month
    FROM (SELECT cell_text, lower(unnest(regexp_extract_all(undotted, '[A-Za-z]+'))) AS word FROM texts)
    JOIN month_words USING (word)
    GROUP BY cell_text HAVING count(*) = 1
), parsed AS (
    SELECT cell_text,
           string_split(bare, '/') AS part,
           list_filter(regexp_extract_all(undotted, '[0-9]+'), lambda run: length(run) = 4) AS years,
           TRY_CAST(CASE
               WHEN regexp_full_match(bare, '(?s)\d{4}-\d\d-\d\d([ T].*)?') THEN left(bare, 10)
               WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}')
                   THEN part[3] || '-' || part[1] || '-' || part[2]
               WHEN regexp_full_match(bare, '\d\d?/\d{4}') THEN part[2] || '-' || part[1] || '-1'
               WHEN length(years) = 1 THEN years[1] || '-' || named_month || '-1'
           END AS DATE) AS day,
           CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(bare AS DOUBLE) END AS number
    FROM texts LEFT JOIN named USING (cell_text)
)
SELECT DISTINCT workbook_id, sheet, row_idx, col_idx, cell_text,
       CASE WHEN year(day) BETWEEN 1900 AND 2199 THEN date_trunc('month', day)::DATE END AS cell_month,
       CASE WHEN isfinite(number) THEN number END AS cell_number
FROM sheet_cells JOIN parsed USING (cell_text)
