WITH shares AS (
    SELECT area_id, f.code_good_service AS code_food, date_month, f.cpi_index AS food_index,
           o.cpi_index AS overall_index, 100 * f.cpi_index / o.cpi_index AS relative_index
    FROM $current_foods f JOIN $usable o USING (area_id, date_month)
    WHERE f.cpi_index > 0 AND o.sheet_kind = 'groups' AND o.code_good_service = '0999'
)
SELECT s.*, s.relative_index / e.relative_index AS year_ratio
FROM shares s
LEFT JOIN shares e
  ON e.area_id = s.area_id AND e.code_food = s.code_food AND e.date_month + INTERVAL 1 YEAR = s.date_month
