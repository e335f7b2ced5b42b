-- Both lookups in one table.
SELECT 'groups' AS kind, code_good_service AS code, name_good_service AS name,
       short_name_good_service AS short_name, line_no
FROM group_labels
UNION ALL
SELECT 'foods', code_food, name_food, short_name_food, line_no FROM food_labels
