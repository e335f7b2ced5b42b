-- In a chain of dated columns whose later members have a % header, the roles alternate.
WITH headers AS $header_columns, dated AS (
    SELECT *, coalesce(contains(header_text, '%') AND lag(col_idx) OVER w = col_idx - 1, false) AS follows
    FROM headers WHERE date_month IS NOT NULL
    WINDOW w AS (PARTITION BY workbook_id, sheet ORDER BY col_idx)
), chained AS (
    SELECT *, max(col_idx) FILTER (NOT follows) OVER (PARTITION BY workbook_id, sheet ORDER BY col_idx)
              AS chain_start
    FROM dated
)
SELECT c.workbook_id, c.sheet, c.col_idx AS index_col, p.col_idx AS pct_col, c.date_month
FROM chained c
LEFT JOIN headers p
  ON p.workbook_id = c.workbook_id AND p.sheet = c.sheet AND p.col_idx = c.col_idx + 1
 AND contains(p.header_text, '%')
WHERE (c.col_idx - c.chain_start) % 2 = 0
