-- Every reading under each kind of lookup that covers it, with its short name there.
WITH covered AS (
    SELECT 'groups' AS kind, * FROM $readings WHERE sheet_kind = 'groups'
    UNION ALL
    SELECT 'foods', * FROM $readings
    WHERE (sheet_kind = 'groups' AND code_good_service = '01')
       OR (sheet_kind = 'divisions' AND code_good_service LIKE '01__')
)
SELECT r.*, l.short_name
FROM covered r
LEFT JOIN $lookups l
  ON l.kind = r.kind AND l.code = r.code_good_service AND l.name = r.name_good_service
